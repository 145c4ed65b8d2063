-- One row per elimination round of each result row.
SELECT event_key, comp_id, tableau.key AS round_key, tableau.value.tab_size AS tab_size,
       tableau.value.tableau_data AS lines
FROM (SELECT event_key, comp_id, unnest(map_entries(drawtableaux)) AS tableau FROM archive_results)
