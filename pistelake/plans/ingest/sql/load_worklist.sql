SELECT load_id, cmp_id FROM ${run_ids} WHERE cmp_id NOT IN (SELECT cmp_id FROM ${ledger_lines})
