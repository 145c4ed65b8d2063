-- The lines of the ledger that hold one integer.
SELECT * FROM (
    SELECT line_no, try_cast(regexp_extract(line_text, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS cmp_id
    FROM bad_records
)
WHERE cmp_id IS NOT NULL
