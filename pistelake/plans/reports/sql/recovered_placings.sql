WITH unrecorded AS (
    SELECT event_key FROM archive_results GROUP BY event_key HAVING max(len(drawtournresults)) = 0
), bouts AS (
    SELECT * FROM ${tableau_bouts} b JOIN unrecorded USING (event_key) WHERE tab_size >= 2
), finishes AS (
    SELECT event_key, loser AS name, tab_size // 2 + 1 AS best_place, tab_size AS worst_place FROM bouts
    UNION
    SELECT event_key, winner, 1, 1 FROM bouts WHERE tab_size = 2
)
SELECT * FROM finishes QUALIFY count(*) OVER (PARTITION BY event_key, name) = 1
