-- What the name of each batch claims; nulls for a name that breaks the pattern.
SELECT batch_file, nullif(piece.prefix, '') AS prefix,
       try_cast(piece.lo AS BIGINT) AS id_lo, try_cast(piece.hi AS BIGINT) AS id_hi
FROM (
    SELECT DISTINCT batch_file,
           regexp_extract(batch_file, '(?s)^(.+)_load_(\d{1,18})_(\d{1,18})\.parquet$', ['prefix', 'lo', 'hi']) AS piece
    FROM results_bronze
)
