-- One row per cell of the poule score sheets, with the opponent's name and the opponent's cell for the same bout.
WITH sheets AS (
    SELECT event_key, comp_id, unnest(map_entries(drawpouleround.poules)) AS sheet FROM archive_results
), slots AS (
    SELECT *, unnest(map_entries(sheet.value)) AS fencer FROM sheets
), cells AS (
    SELECT *, unnest(map_entries(fencer.value.matches)) AS bout FROM slots
)
SELECT event_key, comp_id, sheet.key AS poule, fencer.key AS slot, bout.key AS opponent_slot,
       fencer.value.name AS name, sheet.value[bout.key].name AS opponent_name,
       bout.value AS cell, sheet.value[bout.key].matches[fencer.key] AS opponent_cell
FROM cells
