SELECT doc_id, batch_file, loaded_at, cmp.cmp_id AS cmp_id, cmp.name AS comp_name, cmp.comp_start AS comp_start,
       cmp.comp_end AS comp_end, cmp.host AS host, cmp.category AS category, cmp.date AS display_date, firstevent,
       len(availevents)::INT AS listed_events, length(events)::INT AS events_chars
FROM results_bronze
