SELECT event_key, round_key, tab_size, list_pos, pos, name, points_for, points_against, code
FROM (SELECT *, generate_subscripts(lines, 1)::INT AS list_pos, unnest(lines, recursive := true) FROM ${tableau_rounds})
