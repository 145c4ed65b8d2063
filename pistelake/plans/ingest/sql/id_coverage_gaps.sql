WITH missing AS (
    SELECT unnest(range(id_lo, id_hi)) AS id FROM ${batch_claims}
    EXCEPT SELECT cmp_id FROM ${ledger_lines}
    EXCEPT SELECT comp_id FROM ${typed_documents}
)
SELECT min(id) AS gap_lo, max(id) + 1 AS gap_hi, count(*) AS missing_ids
FROM (SELECT id, id - row_number() OVER (ORDER BY id) AS gap FROM missing)
GROUP BY gap
