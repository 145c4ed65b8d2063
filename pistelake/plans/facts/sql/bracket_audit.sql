WITH tableaux AS ${tableau_rounds}, lines AS ${flatten_tableaux}, final_placings AS ${placings}, checked AS (
    SELECT event_key, round_key, bout_no, tab_size, winner, CASE
        WHEN tab_size > 2 AND NOT EXISTS (
            FROM tableaux t WHERE t.event_key = b.event_key AND t.tab_size = b.tab_size / 2
        ) THEN 'next_round_missing'
        WHEN tab_size > 2 AND NOT EXISTS (
            FROM lines l
            WHERE l.event_key = b.event_key AND l.tab_size = b.tab_size / 2 AND l.pos = b.bout_no AND l.name = b.winner
        ) THEN 'winner_not_advanced'
        WHEN tab_size = 2 AND NOT EXISTS (FROM final_placings p WHERE p.event_key = b.event_key) THEN 'placings_missing'
        WHEN tab_size = 2 AND NOT EXISTS (
            FROM final_placings p WHERE p.event_key = b.event_key AND p.name = b.winner AND p.place = '1'
        ) THEN 'champion_not_first'
    END AS problem
    FROM ${tableau_bouts} b
)
SELECT * FROM checked WHERE problem IS NOT NULL
