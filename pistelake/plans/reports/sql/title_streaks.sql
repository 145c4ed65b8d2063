SELECT uid, short_desc, min(season) AS first_season, max(season) AS last_season,
       count(DISTINCT season)::INT AS seasons, count(DISTINCT comp_id) AS tourns_won
FROM (
    SELECT *, season - dense_rank() OVER (PARTITION BY uid, short_desc ORDER BY season) AS streak
    FROM ${entry_facts} WHERE place_num = 1 AND comp_category = 'open'
)
GROUP BY uid, short_desc, streak
HAVING seasons >= 2
