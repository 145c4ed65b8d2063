WITH delivered AS ${competitions_silver}
SELECT *, CASE WHEN comp_id IN (SELECT comp_id FROM archive_competitions) THEN 'replaced' ELSE 'inserted' END AS action
FROM delivered
UNION ALL
SELECT * REPLACE (nullif(category, '') AS category), 'kept'
FROM archive_competitions ANTI JOIN delivered USING (comp_id)
