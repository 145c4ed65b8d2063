WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS tableau_id FROM ${tableau_rounds}
), sole_lines AS (
    SELECT *, ((pos::BIGINT + 1) // 2)::INT AS bout_no
    FROM (SELECT DISTINCT * FROM (SELECT * EXCLUDE (lines), unnest(lines, recursive := true) FROM numbered))
    WHERE pos > 0
    QUALIFY count(*) OVER (PARTITION BY tableau_id, pos) = 1
), bouts AS (
    SELECT DISTINCT w.event_key, w.comp_id, w.round_key, bout_no, w.tab_size, w.name AS winner, l.name AS loser,
           try_cast(regexp_extract(w.points_for, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS winner_touches,
           try_cast(regexp_extract(l.points_for, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT) AS loser_touches
    FROM sole_lines w JOIN sole_lines l USING (tableau_id, bout_no)
    WHERE w.code = 'V' AND l.code IS DISTINCT FROM 'V'
      AND w.name <> l.name AND w.name NOT IN ('', 'BYE') AND l.name NOT IN ('', 'BYE')
)
SELECT * FROM bouts QUALIFY count(*) OVER (PARTITION BY event_key, round_key, bout_no) = 1
