WITH held AS (
    SELECT r.comp_id, event_key, event_number, long_desc, drawtournresults
    FROM archive_results r JOIN archive_events USING (event_key)
), lines AS (
    SELECT DISTINCT comp_id, event_key, line FROM held, unnest(drawtournresults) AS listed(line) WHERE line IS NOT NULL
), indexed AS (
    SELECT *, (SELECT min(event_key) FROM held WHERE comp_id = c.comp_id AND event_number = first_event) AS first_event_key
    FROM archive_competitions c
)
SELECT comp_id, comp_name, comp_year, comp_display_date,
       (SELECT count(DISTINCT event_key) FROM held WHERE comp_id = c.comp_id) AS events,
       (SELECT count(*) FROM lines WHERE comp_id = c.comp_id) AS lines,
       first_event_key,
       (SELECT long_desc FROM archive_events WHERE event_key = first_event_key) AS first_event_desc,
       CASE WHEN first_event_key IS NOT NULL THEN coalesce((
           SELECT string_agg(DISTINCT line.name, '|' ORDER BY line.name) FROM lines
           WHERE comp_id = c.comp_id AND event_key = first_event_key AND line.place = '1' AND line.name <> ''
       ), '') END AS winners
FROM indexed c
