SELECT name_a, name_b, count(*) AS bouts, count(*) FILTER (stage = 'tableau') AS elimination_bouts,
       count(*) FILTER (winner = name_a) AS a_wins, count(*) FILTER (winner = name_b) AS b_wins,
       coalesce(sum(if(winner = name_a, winner_touches, loser_touches)) FILTER (scored), 0)::BIGINT AS a_touches,
       coalesce(sum(if(winner = name_b, winner_touches, loser_touches)) FILTER (scored), 0)::BIGINT AS b_touches,
       min(start_date) AS first_met, max(start_date) AS last_met
FROM (
    SELECT *, least(winner, loser) AS name_a, greatest(winner, loser) AS name_b,
           winner_touches IS NOT NULL AND loser_touches IS NOT NULL AS scored
    FROM ${bout_facts}
)
GROUP BY name_a, name_b
