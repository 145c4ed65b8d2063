SELECT request_id, if(readable, 'bronze', 'quarantine') AS destination, requested_id, requested_at,
       cmp_id, delivered_events
FROM ${successful_answers} a JOIN ${response_bodies_to_rows} b USING (request_id, requested_id)
WHERE requested_id NOT IN (SELECT cmp_id FROM ${ledger_lines})
