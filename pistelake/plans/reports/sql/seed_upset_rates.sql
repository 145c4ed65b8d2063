WITH ranks AS (
    SELECT event_key, name, min(seed) AS seed
    FROM (
        SELECT *, try_cast(regexp_extract(rank_key, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS seed
        FROM ${flatten_poule_results}
    )
    GROUP BY event_key, name HAVING count(DISTINCT seed) = 1
), gaps AS (
    SELECT short_desc, tab_size, w.seed::BIGINT - l.seed AS gap
    FROM ${tableau_bouts} b JOIN archive_events USING (event_key)
    JOIN ranks w ON w.event_key = b.event_key AND w.name = winner
    JOIN ranks l ON l.event_key = b.event_key AND l.name = loser
)
SELECT short_desc, tab_size, count(*) AS bouts, count(*) FILTER (gap > 0) AS upsets, upsets / bouts AS upset_rate,
       max(gap) FILTER (gap > 0) AS biggest_upset
FROM gaps WHERE gap <> 0
GROUP BY short_desc, tab_size
