WITH recent AS (
    SELECT *, unnest(CASE WHEN len(availevents) > 0 THEN range(1, len(availevents) + 1) ELSE [0] END) AS i
    FROM results_bronze
), early AS (
    SELECT *, unnest(CASE WHEN len(availevents) > 0 THEN range(1, len(availevents) + 1) ELSE [0] END) AS i
    FROM early_bronze
)
SELECT 'results_bronze' AS source, doc_id, i::INT AS list_pos, firstevent, NULL::VARCHAR AS notice,
       cmp.cmp_id AS cmp_id, cmp.name AS comp_name, cmp.comp_start AS comp_start, cmp.host AS host,
       NULL::VARCHAR AS venue, availevents[i].event_id AS event_id, availevents[i].event AS event,
       availevents[i].category AS event_category, availevents[i].short_desc AS short_desc,
       availevents[i].long_desc AS long_desc
FROM recent
UNION ALL
SELECT 'early_bronze', doc_id, i::INT, firstevent::VARCHAR, notice,
       cmp.cmp_id::VARCHAR, cmp.name, cmp.comp_start, NULL,
       cmp.venue, availevents[i].event_id::VARCHAR, availevents[i].event::VARCHAR,
       availevents[i].category, availevents[i].short_desc, NULL
FROM early
