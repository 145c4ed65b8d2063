WITH latest_runs AS (
    SELECT load_id, format('{}_load_{}_{}.parquet', prefix, id_lo, id_hi) AS batch_file
    FROM load_runs
    QUALIFY row_number() OVER (PARTITION BY batch_file ORDER BY started_at DESC, load_id DESC) = 1
), first_successes AS (
    SELECT load_id, min(request_id) AS request_id
    FROM fetch_log JOIN ${load_worklist} w USING (load_id, cmp_id)
    WHERE status_code = 200
    GROUP BY load_id, cmp_id
)
SELECT batch_file, load_id, requested_id, cmp_id, comp_name, listed_events, delivered_events
FROM latest_runs JOIN first_successes USING (load_id) JOIN ${response_bodies_to_rows} b USING (request_id)
WHERE readable
