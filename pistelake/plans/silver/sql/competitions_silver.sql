SELECT comp_id, cmp.name AS comp_name, start_date, end_date, cmp.host AS host, nullif(cmp.category, '') AS category,
       first_event, cmp.date AS comp_display_date, year(start_date)::INT AS comp_year
FROM ${typed_documents}
WHERE is_newest
