WITH best AS (
    SELECT DISTINCT ON (event_key, uid) event_key, uid,
           CASE WHEN regexp_full_match(place, '[1-9]\d{0,5}[T=]?') THEN rtrim(place, 'T=')::INT END AS place_num,
           name, club, region, country, c.comp_id, start_date, year(start_date)::INT AS season,
           c.category AS comp_category, short_desc
    FROM ${placings} p JOIN archive_competitions c USING (comp_id) JOIN archive_events USING (event_key)
    WHERE is_registered AND start_date IS NOT NULL
    ORDER BY place_num, name, club, region, country, c.comp_id
)
SELECT *, (count(*) OVER (PARTITION BY event_key))::INT AS field_size FROM best
