SELECT batch_file, prefix, id_lo, id_hi, max(loaded_at) AS last_loaded_at, count(*) AS documents,
       count(*) FILTER (comp_id IS NULL) AS without_id,
       CASE WHEN prefix IS NOT NULL THEN count(*) FILTER (comp_id < id_lo OR comp_id >= id_hi) END AS out_of_range,
       count(*) FILTER (is_newest) AS current_documents
FROM ${typed_documents} d JOIN ${batch_claims} c USING (batch_file)
GROUP BY batch_file, prefix, id_lo, id_hi
