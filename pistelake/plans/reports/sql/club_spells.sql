WITH numbered AS (
    SELECT uid, start_date, lower(trim(club, ' ')) AS club_key,
           row_number() OVER (PARTITION BY uid ORDER BY start_date, event_key) AS overall,
           row_number() OVER (PARTITION BY uid, club_key ORDER BY start_date, event_key) AS in_club
    FROM ${entry_facts} WHERE club_key <> ''
)
SELECT uid, (row_number() OVER in_time)::INT AS spell_no, club_key, min(start_date) AS first_date,
       max(start_date) AS last_date, count(*) AS entries, lag(club_key) OVER in_time AS previous_club
FROM numbered
GROUP BY uid, club_key, overall - in_club
WINDOW in_time AS (PARTITION BY uid ORDER BY min(overall))
