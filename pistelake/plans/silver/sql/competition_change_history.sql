WITH details AS (
    SELECT comp_id, loaded_at, doc_id, cmp.name AS comp_name, cmp.comp_start AS comp_start, cmp.comp_end AS comp_end,
           cmp.host AS host, cmp.category AS category
    FROM ${typed_documents} WHERE comp_id IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY comp_id ORDER BY loaded_at, doc_id) AS overall,
           row_number() OVER (PARTITION BY comp_id, comp_name, comp_start, comp_end, host, category
                              ORDER BY loaded_at, doc_id) AS among_equals
    FROM details
)
SELECT comp_id, (row_number() OVER in_time)::INT AS version, comp_name, comp_start, comp_end, host, category,
       count(*) AS documents, min(loaded_at) AS valid_from, lead(min(loaded_at)) OVER in_time AS valid_to
FROM numbered
GROUP BY comp_id, comp_name, comp_start, comp_end, host, category, overall - among_equals
WINDOW in_time AS (PARTITION BY comp_id ORDER BY min(overall))
