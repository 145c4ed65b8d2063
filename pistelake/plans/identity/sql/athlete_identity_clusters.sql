WITH RECURSIVE registered AS (
    SELECT * FROM ${folded_placings} WHERE is_registered
), personas AS (
    SELECT DISTINCT uid, folded, region FROM registered WHERE region <> ''
), links AS (
    SELECT DISTINCT a.uid AS one, b.uid AS other FROM personas a JOIN personas b USING (folded, region)
), reach(uid, reached) AS (
    SELECT uid, uid FROM registered
    UNION
    SELECT uid, other FROM reach JOIN links ON one = reached
), clusters AS (
    SELECT uid, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY uid
)
SELECT DISTINCT uid, cluster_id, cluster_size,
       count(DISTINCT event_key) OVER (PARTITION BY cluster_id) AS cluster_events
FROM clusters JOIN registered USING (uid)
