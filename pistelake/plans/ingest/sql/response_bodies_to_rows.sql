SELECT request_id, requested_id, document IS NOT NULL AS readable,
       document ->> '$.cmp.cmp_id' AS cmp_id,
       document ->> '$.cmp.name' AS comp_name,
       document ->> '$.cmp.comp_start' AS comp_start,
       document ->> '$.cmp.comp_end' AS comp_end,
       document ->> '$.cmp.host' AS host,
       document ->> '$.cmp.category' AS category,
       document ->> '$.cmp.date' AS display_date,
       document ->> '$.firstevent' AS firstevent,
       CASE WHEN json_type(document, '$.availEvents') = 'ARRAY'
            THEN json_array_length(document, '$.availEvents') END::INT AS listed_events,
       CASE WHEN json_type(document, '$.events') = 'OBJECT'
            THEN len(json_keys(document, '$.events')) END::INT AS delivered_events
FROM ${successful_answers}
