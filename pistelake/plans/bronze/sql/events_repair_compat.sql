WITH cut AS (
    SELECT doc_id, events, string_split(events, 'None') AS pieces FROM results_bronze
)
SELECT doc_id,
       events.regexp_replace('(''detailedResults'':) ?True', '\1 true', 'g')
             .regexp_replace('(''detailedResults'':) ?False', '\1 false', 'g')
             .replace('None', 'null') AS events_cleaned,
       (len(pieces) - 1)::INT AS nones_replaced,
       len([i FOR i IN range(1, len(pieces))
            IF regexp_matches(right(pieces[i], 1) || left(pieces[i + 1], 1), '[A-Za-z]')
               OR (pieces[i] = '' AND i > 1)
               OR (pieces[i + 1] = '' AND i + 1 < len(pieces))])::INT AS words_damaged
FROM cut
