SELECT *, CASE WHEN names_of_uid = 1 THEN 'shared_name'
               WHEN uids_of_name = 1 THEN 'several_spellings'
               ELSE 'both' END AS conflict
FROM (
    SELECT name, uid, count(DISTINCT event_key) AS events,
           count(*) OVER (PARTITION BY name) AS uids_of_name, count(*) OVER (PARTITION BY uid) AS names_of_uid
    FROM ${placings} WHERE is_registered AND name <> ''
    GROUP BY name, uid
)
WHERE uids_of_name > 1 OR names_of_uid > 1
