SELECT event_key, comp_id, 'filled' AS list_state, list_pos, place, uid, name, region, club, country FROM ${placings}
UNION ALL BY NAME
SELECT event_key, comp_id, CASE WHEN drawtournresults IS NULL THEN 'missing' ELSE 'empty' END AS list_state
FROM archive_results
WHERE coalesce(len(drawtournresults), 0) = 0
