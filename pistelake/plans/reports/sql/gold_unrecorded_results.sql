SELECT event_key, comp_name, comp_year, start_date, short_desc, long_desc
FROM ${flatten_placings} p JOIN archive_competitions USING (comp_id) JOIN archive_events USING (event_key)
WHERE list_state = 'empty'
