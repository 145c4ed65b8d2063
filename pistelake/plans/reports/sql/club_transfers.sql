SELECT least(previous_club, club_key) AS club_a, greatest(previous_club, club_key) AS club_b,
       count(*) FILTER (previous_club < club_key) AS a_to_b, count(*) FILTER (previous_club > club_key) AS b_to_a,
       count(DISTINCT uid) AS athletes, max(first_date) AS last_move
FROM ${club_spells}
WHERE previous_club IS NOT NULL
GROUP BY club_a, club_b
