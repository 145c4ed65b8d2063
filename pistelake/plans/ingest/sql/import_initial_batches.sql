SELECT batch_file, split_part(batch_file, '_', 3)::BIGINT AS range_start,
       row_number() OVER (ORDER BY range_start, batch_file) AS import_order,
       count(*) AS documents, coalesce(sum(length(events)), 0)::BIGINT AS events_chars
FROM results_bronze
WHERE starts_with(batch_file, 'initial') AND regexp_full_match(split_part(batch_file, '_', 3), '\d{1,18}')
GROUP BY batch_file
