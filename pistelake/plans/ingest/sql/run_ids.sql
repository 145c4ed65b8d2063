-- Every id in the range of every run.
SELECT load_id, unnest(range(id_lo, id_hi)) AS cmp_id FROM load_runs
