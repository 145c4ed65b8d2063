WITH counted AS (
    SELECT season, short_desc, uid, greatest(field_size - place_num + 1, 1) AS points
    FROM ${entry_facts}
    WHERE place_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, short_desc, uid ORDER BY points DESC) <= 5
), totals AS (
    SELECT season, short_desc, uid, count(*) AS results_counted, sum(points)::BIGINT AS points
    FROM counted
    GROUP BY season, short_desc, uid
)
SELECT *, (rank() OVER (PARTITION BY season, short_desc ORDER BY points DESC))::INT AS position FROM totals
