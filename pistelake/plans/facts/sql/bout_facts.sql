WITH bouts AS (
    SELECT *, 'poule' AS stage, poule AS group_key FROM ${poule_bouts}
    UNION ALL BY NAME
    SELECT *, 'tableau' AS stage, round_key AS group_key FROM ${tableau_bouts}
), numbers AS (
    SELECT event_key, name, min(uid) AS uid FROM ${placings} WHERE is_registered
    GROUP BY event_key, name HAVING count(DISTINCT uid) = 1
)
SELECT b.event_key, stage, group_key, winner, loser, w.uid AS winner_uid, l.uid AS loser_uid,
       winner_touches, loser_touches, start_date, short_desc
FROM bouts b
LEFT JOIN archive_competitions c ON c.comp_id = b.comp_id
LEFT JOIN archive_events e ON e.event_key = b.event_key
LEFT JOIN numbers w ON w.event_key = b.event_key AND w.name = winner
LEFT JOIN numbers l ON l.event_key = b.event_key AND l.name = loser
