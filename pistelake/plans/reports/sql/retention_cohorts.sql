WITH careers AS (
    SELECT min(season) AS cohort, max(season) AS last_season, list(DISTINCT season) AS seasons,
           max(max(season)) OVER () AS latest
    FROM ${entry_facts} GROUP BY uid
)
SELECT cohort, (season - cohort)::INT AS years_since, count(*) AS cohort_size,
       count(*) FILTER (list_contains(seasons, season)) AS active, count(*) FILTER (last_season >= season) AS remaining,
       active / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(cohort, latest)) AS season FROM careers)
GROUP BY cohort, season
