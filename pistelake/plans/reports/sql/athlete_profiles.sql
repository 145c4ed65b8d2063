SELECT uid,
       last(name ORDER BY start_date, event_key) FILTER (name <> '') AS name,
       last(club ORDER BY start_date, event_key) FILTER (club <> '') AS club,
       last(region ORDER BY start_date, event_key) FILTER (region <> '') AS region,
       min(start_date) AS first_date, max(start_date) AS last_date, count(*) AS entries,
       count(DISTINCT comp_id) AS competitions, count(DISTINCT season) AS seasons,
       count(*) FILTER (place_num = 1) AS wins, count(*) FILTER (place_num <= 3) AS podiums,
       median(place_num)::DOUBLE AS median_place,
       first(short_desc ORDER BY entries_of_type DESC, short_desc) FILTER (short_desc IS NOT NULL) AS main_event
FROM (SELECT *, count(*) OVER (PARTITION BY uid, short_desc) AS entries_of_type FROM ${entry_facts})
GROUP BY uid
