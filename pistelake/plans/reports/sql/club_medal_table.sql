SELECT season, lower(trim(club, ' ')) AS club_key,
       count(*) FILTER (place_num = 1) AS gold, count(*) FILTER (place_num = 2) AS silver,
       count(*) FILTER (place_num = 3) AS bronze, count(*) AS entries,
       count(DISTINCT uid) FILTER (place_num <= 3) AS medallists,
       (rank() OVER (PARTITION BY season ORDER BY gold DESC, silver DESC, bronze DESC))::INT AS position
FROM ${entry_facts}
WHERE club_key <> ''
GROUP BY season, club_key
HAVING medallists > 0
