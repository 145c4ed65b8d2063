WITH fields(field, bits) AS (
    VALUES ('cmp.cmp_id', 64), ('cmp.comp_start', NULL), ('cmp.comp_end', NULL), ('firstevent', 16),
           ('availevents.event_id', 64), ('availevents.event', 32)
), texts AS (
    SELECT 'cmp.cmp_id' AS field, cmp.cmp_id AS text FROM results_bronze
    UNION ALL SELECT 'cmp.comp_start', cmp.comp_start FROM results_bronze
    UNION ALL SELECT 'cmp.comp_end', cmp.comp_end FROM results_bronze
    UNION ALL SELECT 'firstevent', firstevent FROM results_bronze
    UNION ALL SELECT 'availevents.event_id', unnest(availevents).event_id FROM results_bronze
    UNION ALL SELECT 'availevents.event', unnest(availevents).event FROM results_bronze
), judged AS (
    SELECT field, text,
           try_cast(regexp_extract(text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS HUGEINT) AS as_integer,
           try_cast(regexp_extract(text, pattern, 1) AS DATE) AS as_date,
           1::HUGEINT << (bits - 1) AS bound,
           CASE WHEN text IS NULL THEN 'null'
                WHEN regexp_full_match(text, ' *') THEN 'blank'
                WHEN as_integer >= -bound AND as_integer < bound OR bits IS NULL AND as_date IS NOT NULL THEN 'valid'
                ELSE 'invalid' END AS verdict
    FROM texts JOIN fields USING (field), ${day_pattern} AS days(pattern)
)
SELECT field, count(verdict) AS total,
       count(*) FILTER (verdict = 'null') AS nulls, count(*) FILTER (verdict = 'blank') AS blanks,
       count(*) FILTER (verdict = 'valid') AS valid, count(*) FILTER (verdict = 'invalid') AS invalid,
       (SELECT text FROM judged j WHERE j.field = fields.field AND j.verdict = 'invalid'
        GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS commonest_invalid
FROM fields LEFT JOIN judged USING (field)
GROUP BY field
