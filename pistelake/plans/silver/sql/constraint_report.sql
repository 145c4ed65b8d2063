WITH keys AS (
    SELECT 'archive_competitions' AS table_name, comp_id::VARCHAR AS value FROM archive_competitions
    UNION ALL SELECT 'archive_events', event_key FROM archive_events
    UNION ALL SELECT 'archive_results', event_key FROM archive_results
), checked AS (
    SELECT table_name, 'key_not_null' AS rule, value, value IS NOT NULL AS holds FROM keys
    UNION ALL
    SELECT table_name, 'key_unique', value, value IS NULL OR count(*) OVER (PARTITION BY table_name, value) = 1
    FROM keys
    UNION ALL
    SELECT 'archive_events', 'competition_exists', comp_id, comp_id IN (SELECT comp_id FROM archive_competitions)
    FROM archive_events
    UNION ALL
    SELECT 'archive_results', 'competition_exists', comp_id, comp_id IN (SELECT comp_id FROM archive_competitions)
    FROM archive_results
    UNION ALL
    SELECT 'archive_results', 'event_exists', event_key, event_key IN (SELECT event_key FROM archive_events)
    FROM archive_results
)
SELECT table_name, rule, count(*) AS rows_checked, count(*) FILTER (holds IS NOT TRUE) AS bad_rows,
       count(DISTINCT value) FILTER (holds IS NOT TRUE) AS bad_values, bad_rows = 0 AS passed
FROM checked
GROUP BY table_name, rule
