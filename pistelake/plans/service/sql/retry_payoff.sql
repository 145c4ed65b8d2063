WITH attempts AS (
    SELECT DISTINCT ON (load_id, cmp_id, attempt) * FROM ${distinct_requests} ORDER BY start_ms, request_id
)
SELECT retry.attempt, coalesce(earlier.status_code::VARCHAR, earlier.failure) AS previous_answer,
       count(*) AS retries, count(*) FILTER (retry.status_code = 200) AS succeeded,
       succeeded / retries AS success_rate, avg(retry.start_ms - earlier.end_ms) AS mean_wait_ms
FROM attempts retry JOIN attempts earlier USING (load_id, cmp_id)
WHERE retry.attempt = earlier.attempt + 1
GROUP BY retry.attempt, previous_answer
