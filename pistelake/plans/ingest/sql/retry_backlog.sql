SELECT cmp_id, count(DISTINCT w.load_id) AS runs, count(DISTINCT request_id) AS requests,
       max(requested_at) AS last_requested_at,
       CASE WHEN count(request_id) = 0 THEN 'never_asked'
            WHEN max(attempt) >= 5 THEN 'exhausted'
            ELSE 'interrupted' END AS state
FROM ${load_worklist} w LEFT JOIN fetch_log USING (cmp_id)
GROUP BY cmp_id
HAVING bool_or(failure = 'unexpected' OR status_code NOT IN (429, 500, 502, 503, 504, 508)) IS NOT TRUE
