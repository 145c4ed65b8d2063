-- Each request with status 200, with its body as a document if that is one JSON object.
SELECT DISTINCT request_id, load_id, cmp_id AS requested_id, requested_at,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
FROM fetch_log
WHERE status_code = 200
