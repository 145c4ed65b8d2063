SELECT (row_number() OVER (ORDER BY loaded_at DESC, doc_id DESC))::INT AS position,
       doc_id, batch_file, loaded_at, cmp_id, comp_name, events_chars
FROM ${register_bronze}
QUALIFY position <= 50
