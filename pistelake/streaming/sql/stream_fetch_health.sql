SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status_code = 200) AS succeeded,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code IN (500, 502, 503, 504, 508)) AS server_errors,
       count(*) FILTER (status_code IS NULL) AS unanswered,
       requests - succeeded - throttled - server_errors - unanswered AS rejected,
       count(*) FILTER (attempt > 1) AS retries,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT DISTINCT * EXCLUDE (body) FROM fetch_log)
GROUP BY hour_start
