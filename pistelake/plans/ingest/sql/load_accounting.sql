WITH ids AS (
    SELECT load_id, cmp_id,
           CASE WHEN cmp_id IN (SELECT cmp_id FROM ${ledger_lines}) THEN 'known' ELSE outcome END AS fate
    FROM ${run_ids} r LEFT JOIN ${response_outcomes} o USING (load_id, cmp_id)
)
SELECT load_id, count(cmp_id) AS range_ids,
       count(*) FILTER (fate = 'known') AS known_bad,
       count(*) FILTER (fate = 'valid') AS successful,
       count(*) FILTER (fate = 'bad') AS new_bad,
       known_bad + new_bad AS unsuccessful,
       successful + unsuccessful AS total,
       range_ids - total AS unaccounted
FROM load_runs LEFT JOIN ids USING (load_id)
GROUP BY load_id
