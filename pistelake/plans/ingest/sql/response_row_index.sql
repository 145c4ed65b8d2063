SELECT request_id, requested_id AS cmp_id, load_id, row_number() OVER (ORDER BY requested_id, request_id) AS row_index
FROM ${successful_answers}
