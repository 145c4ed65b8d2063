SELECT event_key, comp_id, standing.key AS rank_key, unnest(standing.value)
FROM (SELECT event_key, comp_id, unnest(map_entries(drawpouleresults)) AS standing FROM archive_results)
