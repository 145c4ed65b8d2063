WITH sizes AS (
    SELECT short_desc AS event, count(DISTINCT event_key) AS events, count(list_pos) AS placings
    FROM archive_events LEFT JOIN ${placings} p USING (event_key) GROUP BY short_desc
)
SELECT s.*,
       (SELECT count(*) FROM ${gold_unrecorded_results} WHERE short_desc IS NOT DISTINCT FROM s.event) AS unrecorded,
       name AS leader, tourns_won AS leader_wins
FROM sizes s LEFT JOIN ${top_winners_per_event} t ON t.event IS NOT DISTINCT FROM s.event AND position = 1
