WITH answers AS (
    SELECT request_id, document, document ->> '$.cmp.comp_start' AS comp_start FROM ${successful_answers}
), objects AS (
    SELECT request_id, '' AS prefix, document::JSON AS object FROM answers
    UNION ALL SELECT request_id, 'cmp.', json_extract(document, '$.cmp') FROM answers
    UNION ALL SELECT request_id, 'availEvents[].', unnest(json_extract(document, '$.availEvents[*]')) FROM answers
    UNION ALL SELECT request_id, 'events.*.', unnest(json_extract(document, '$.events.*')) FROM answers
), members AS (
    SELECT request_id, prefix || unnest(json_keys(object)) AS path, unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
), years AS (
    SELECT request_id,
           year(try_cast(regexp_extract(comp_start, ${day_pattern}, 1) AS DATE))::INT AS held_in
    FROM answers
)
SELECT path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT request_id) AS documents, min(held_in) AS first_year, max(held_in) AS last_year
FROM members JOIN years USING (request_id)
GROUP BY ALL
