SELECT load_id, cmp_id,
       CASE WHEN bool_or(status_code = 200) THEN 'valid'
            WHEN bool_or(failure = 'unexpected') THEN 'bad'
            WHEN bool_or(status_code NOT IN (429, 500, 502, 503, 504, 508)) THEN 'rejected'
            WHEN max(attempt) >= 5 THEN 'exhausted'
            ELSE 'retry' END AS outcome,
       count(DISTINCT request_id) AS requests,
       max(attempt) AS last_attempt,
       last(status_code ORDER BY requested_at, request_id) AS last_status
FROM fetch_log
GROUP BY load_id, cmp_id
