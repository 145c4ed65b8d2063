-- Each request once, with its start and end in milliseconds.
SELECT DISTINCT * EXCLUDE (body), epoch_us(requested_at) // 1000 AS start_ms, start_ms + elapsed_ms AS end_ms
FROM fetch_log
