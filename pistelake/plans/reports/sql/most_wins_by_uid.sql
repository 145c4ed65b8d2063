WITH registered AS (
    SELECT *, count(DISTINCT event_key) OVER (PARTITION BY uid, category, event, name) AS events_under_name
    FROM ${appearances} WHERE is_registered
)
SELECT uid, category, event, first(name ORDER BY events_under_name DESC, name) FILTER (name <> '') AS name,
       count(DISTINCT comp_id) AS tourns_attended, count(DISTINCT comp_id) FILTER (won) AS tourns_won,
       min(start_date) FILTER (won) AS first_win_date, max(start_date) FILTER (won) AS last_win_date
FROM registered
GROUP BY uid, category, event
HAVING bool_or(won)
