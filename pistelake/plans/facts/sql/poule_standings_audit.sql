WITH sides AS (
    SELECT event_key, poule, unnest([winner, loser]) AS name, unnest([1, 0]) AS won,
           unnest([winner_touches, loser_touches]) AS own, unnest([loser_touches, winner_touches]) AS opposing
    FROM ${poule_bouts}
), records AS (
    SELECT event_key, poule, name, count(*) AS bouts, sum(won)::BIGINT AS victories,
           sum(own)::BIGINT AS scored, sum(opposing)::BIGINT AS received
    FROM sides GROUP BY ALL
), recorded AS (
    SELECT event_key, poule, name,
           min(try_cast(regexp_extract(poule_pos, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)) AS recorded_pos
    FROM ${flatten_poule_results} GROUP BY ALL
)
SELECT records.*,
       (rank() OVER (PARTITION BY event_key, poule
                     ORDER BY victories / bouts DESC, scored - received DESC, scored DESC))::INT AS computed_pos,
       recorded_pos, computed_pos = recorded_pos AS agrees
FROM records LEFT JOIN recorded USING (event_key, poule, name)
