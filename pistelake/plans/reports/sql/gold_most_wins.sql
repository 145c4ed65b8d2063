SELECT name, event, count(DISTINCT comp_id) AS tourns_attended, count(DISTINCT comp_id) FILTER (won) AS tourns_won,
       min(start_date) FILTER (won) AS first_win_date, max(start_date) FILTER (won) AS last_win_date
FROM ${appearances}
WHERE category = 'open' AND comp_year >= 2015
GROUP BY name, event
HAVING bool_or(won)
