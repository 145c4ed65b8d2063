-- One row per element of the final placings.
SELECT *, coalesce(uid NOT IN ('', '0'), false) AS is_registered
FROM (
    SELECT event_key, comp_id, generate_subscripts(drawtournresults, 1)::INT AS list_pos,
           unnest(drawtournresults, recursive := true)
    FROM archive_results
)
