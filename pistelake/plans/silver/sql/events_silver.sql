WITH elements AS (
    SELECT comp_id, cmp.cmp_id AS cmp_id, loaded_at, doc_id,
           unnest(availevents) AS e, generate_subscripts(availevents, 1) AS list_pos
    FROM ${typed_documents}
)
SELECT DISTINCT ON (e.event_id, e.short_desc)
       cmp_id || '_' || e.event_id || '_' || e.short_desc AS event_key,
       try_cast(regexp_extract(e.event_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS event_id,
       comp_id,
       try_cast(regexp_extract(e.event, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS event_num,
       nullif(e.category, '') AS category, e.short_desc AS short_desc, e.long_desc AS long_desc
FROM elements
WHERE comp_id IS NOT NULL AND event_id IS NOT NULL AND e.short_desc <> ''
ORDER BY loaded_at DESC, doc_id DESC, list_pos
