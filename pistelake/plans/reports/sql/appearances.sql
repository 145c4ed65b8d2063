-- Each placing with its competition and event type, and whether it is a win.
SELECT name, uid, is_registered, event_key, short_desc AS event, c.comp_id, c.category, comp_year, start_date,
       place = '1' AS won
FROM ${placings} p JOIN archive_competitions c USING (comp_id) JOIN archive_events USING (event_key)
