WITH requests AS (
    SELECT status_code, start_ms // 1000 AS clock_second FROM ${distinct_requests}
), paced AS (
    SELECT *, count(*) OVER (ORDER BY clock_second RANGE BETWEEN 10 PRECEDING AND 1 PRECEDING) AS recent_requests
    FROM requests
)
SELECT recent_requests, count(*) AS requests, count(*) FILTER (status_code = 429) AS throttled,
       throttled / count(*) AS throttled_share
FROM paced
GROUP BY recent_requests
