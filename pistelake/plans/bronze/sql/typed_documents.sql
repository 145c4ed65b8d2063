-- Bronze with its competition's id, dates and first event typed, and the newest document of each competition marked.
SELECT *, comp_id IS NOT NULL
          AND row_number() OVER (PARTITION BY comp_id ORDER BY loaded_at DESC, doc_id DESC) = 1 AS is_newest
FROM (
    SELECT *,
           try_cast(regexp_extract(cmp.cmp_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS comp_id,
           try_cast(regexp_extract(firstevent, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS SMALLINT) AS first_event,
           try_cast(regexp_extract(cmp.comp_start, ${day_pattern}, 1) AS DATE) AS start_date,
           try_cast(regexp_extract(cmp.comp_end, ${day_pattern}, 1) AS DATE) AS end_date
    FROM results_bronze
)
