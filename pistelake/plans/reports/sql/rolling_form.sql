WITH facts AS ${entry_facts}, days AS (SELECT DISTINCT uid, short_desc, start_date FROM facts)
SELECT d.uid, d.short_desc, d.start_date, count(*) AS entries, count(*) FILTER (place_num = 1) AS wins,
       count(*) FILTER (place_num <= 3) AS podiums, min(place_num) AS best_place, avg(place_num) AS mean_place,
       (d.start_date - lag(d.start_date) OVER (PARTITION BY d.uid, d.short_desc ORDER BY d.start_date))::INT
           AS days_since_previous
FROM days d JOIN facts f
  ON f.uid = d.uid AND f.short_desc IS NOT DISTINCT FROM d.short_desc AND d.start_date - f.start_date BETWEEN 0 AND 364
GROUP BY d.uid, d.short_desc, d.start_date
