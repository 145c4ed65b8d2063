SELECT comp_id, count(*) AS result_rows,
       count(*) FILTER (drawtournresults IS NULL) AS null_lists,
       count(*) FILTER (len(drawtournresults) = 0) AS empty_lists,
       coalesce(sum(len(drawtournresults)), 0)::BIGINT AS placings,
       coalesce(sum(len([p FOR p IN drawtournresults IF p.uid IS NULL])), 0)::BIGINT AS null_uids,
       coalesce(sum(list_sum([length(p.name) FOR p IN drawtournresults])), 0)::BIGINT AS name_chars,
       coalesce(sum(list_sum([list_sum([cardinality(slot.matches) FOR slot IN map_values(sheet)])
                              FOR sheet IN map_values(drawpouleround.poules)])), 0)::BIGINT AS poule_cells,
       coalesce(sum(list_sum([len(t.tableau_data) FOR t IN map_values(drawtableaux)])), 0)::BIGINT AS tableau_lines
FROM archive_results
GROUP BY comp_id
