WITH cells AS (
    SELECT nullif(region, '') AS region, season, count(*) AS entries, count(DISTINCT uid) AS athletes,
           count(DISTINCT comp_id) AS competitions, count(DISTINCT uid) FILTER (season = debut) AS newcomers
    FROM (SELECT *, min(season) OVER (PARTITION BY uid) AS debut FROM ${entry_facts})
    GROUP BY ALL
)
SELECT c.*, coalesce(p.athletes, 0) AS previous_athletes, c.athletes / p.athletes - 1 AS growth,
       c.entries / sum(c.entries) OVER (PARTITION BY c.season) AS entry_share
FROM cells c LEFT JOIN cells p ON p.region IS NOT DISTINCT FROM c.region AND p.season = c.season - 1
