WITH numbered AS (
    SELECT batch_file, events,
           row_number() OVER (PARTITION BY comp_id ORDER BY loaded_at, doc_id) AS delivery,
           row_number() OVER (PARTITION BY cmp, firstevent, availevents, events ORDER BY loaded_at, doc_id) AS copy_no
    FROM ${typed_documents} WHERE comp_id IS NOT NULL
)
SELECT batch_file, count(*) FILTER (delivery = 1) AS new, count(*) FILTER (delivery > 1 AND copy_no = 1) AS revised,
       count(*) FILTER (copy_no > 1) AS repeated,
       coalesce(sum(length(events)) FILTER (copy_no > 1), 0)::BIGINT AS repeated_chars
FROM numbered
GROUP BY batch_file
