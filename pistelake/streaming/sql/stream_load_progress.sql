WITH latest AS (SELECT load_id, cmp_id, max(requested_at) AS requested_at FROM fetch_log GROUP BY ALL)
SELECT load_id, count(*) FILTER (outcome = 'valid') AS valid, count(*) FILTER (outcome = 'bad') AS bad,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'exhausted') AS exhausted,
       count(*) FILTER (outcome = 'retry') AS retrying, count(cmp_id) FILTER (outcome IS NULL) AS not_asked,
       max(requested_at) AS last_request_at
FROM load_runs LEFT JOIN ${run_ids} r USING (load_id)
LEFT JOIN ${response_outcomes} o USING (load_id, cmp_id) LEFT JOIN latest USING (load_id, cmp_id)
GROUP BY load_id
