SELECT cmp_id, false AS is_new, count(*) AS line_count FROM ${ledger_lines} GROUP BY cmp_id
UNION
SELECT cmp_id, true, 1 FROM ${response_outcomes}
WHERE outcome = 'bad' AND cmp_id NOT IN (SELECT cmp_id FROM ${ledger_lines})
