WITH pauses AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY load_id ORDER BY requested_at) AS pause
    FROM (SELECT DISTINCT request_id, load_id, cmp_id, requested_at FROM fetch_log WHERE status_code = 429)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 SECONDS) OVER (PARTITION BY load_id ORDER BY requested_at) AS episode
    FROM pauses
)
SELECT load_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS requests, count(DISTINCT cmp_id) AS ids_affected
FROM numbered
GROUP BY load_id, episode
