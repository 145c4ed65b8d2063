WITH timed AS (
    SELECT *, max(end_ms) OVER (
        PARTITION BY load_id ORDER BY start_ms, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS busy_until
    FROM ${distinct_requests} WHERE elapsed_ms > 0
), counted AS (
    SELECT *, (
        SELECT count(*) FROM timed other
        WHERE other.load_id = one.load_id AND other.start_ms <= one.start_ms AND other.end_ms > one.start_ms
    ) AS in_flight
    FROM timed one
)
SELECT load_id, count(*) AS requests, max(in_flight) AS peak_in_flight,
       sum(greatest(end_ms - greatest(start_ms, busy_until), 0))::BIGINT AS busy_ms,
       sum(elapsed_ms) / busy_ms AS mean_in_flight
FROM counted
GROUP BY load_id
