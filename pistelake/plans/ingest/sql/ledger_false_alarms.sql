SELECT * FROM (
    SELECT cmp_id, min(line_no) AS first_line_no, count(DISTINCT doc_id) AS documents,
           max(loaded_at) AS last_loaded_at, cmp_id IN (SELECT comp_id FROM archive_competitions) AS archived
    FROM ${ledger_lines} l LEFT JOIN ${typed_documents} d ON d.comp_id = l.cmp_id
    GROUP BY cmp_id
)
WHERE documents > 0 OR archived
