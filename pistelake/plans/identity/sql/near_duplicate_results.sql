WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY event_key) AS size
    FROM (SELECT DISTINCT event_key, uid, place FROM ${placings} WHERE is_registered AND place IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.event_key AS event_key_a, b.event_key AS event_key_b, count(*)::INT AS shared,
       shared / (a.size + b.size - shared) AS similarity
FROM members a JOIN members b USING (uid, place)
WHERE a.event_key < b.event_key
GROUP BY a.event_key, b.event_key, a.size, b.size
HAVING 5 * shared >= 3 * (a.size + b.size - shared)
