WITH states AS (
    SELECT event_key, host, comp_year, max(len(drawtournresults)) AS longest, bool_or(detailedresults) AS has_details
    FROM archive_events JOIN archive_competitions USING (comp_id) LEFT JOIN archive_results USING (event_key)
    GROUP BY ALL
)
SELECT ['host_year', 'host', 'year', 'all'][grouping(host, comp_year) + 1] AS level, host, comp_year,
       count(*) AS events, count(*) FILTER (longest > 0) AS recorded, count(*) FILTER (longest = 0) AS unrecorded,
       count(*) FILTER (longest IS NULL) AS unknown, count(*) FILTER (has_details) AS detailed,
       recorded / count(*) AS recorded_share
FROM states
GROUP BY CUBE (host, comp_year)
HAVING count(*) > 0
