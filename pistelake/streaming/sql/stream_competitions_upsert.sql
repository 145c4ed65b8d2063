WITH deliveries AS (
    SELECT comp_id, doc_id, loaded_at, is_newest, count(*) OVER (PARTITION BY comp_id) AS deliveries
    FROM ${typed_documents}
)
SELECT * EXCLUDE (is_newest) FROM ${competitions_silver} c JOIN deliveries USING (comp_id) WHERE is_newest
