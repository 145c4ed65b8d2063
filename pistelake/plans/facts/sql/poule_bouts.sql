SELECT * FROM (
    SELECT DISTINCT event_key, comp_id, poule, slot AS winner_slot, opponent_slot AS loser_slot,
           name AS winner, opponent_name AS loser,
           CASE WHEN cell = 'V' THEN 5 ELSE cell[2:]::INT END AS winner_touches, opponent_cell[2:]::INT AS loser_touches
    FROM ${sheet_cells}
    WHERE regexp_full_match(cell, 'V\d?\d?') AND regexp_full_match(opponent_cell, 'D\d\d?')
      AND name <> opponent_name AND name <> '' AND opponent_name <> ''
)
QUALIFY count(*) OVER (PARTITION BY event_key, poule, list_sort([winner_slot, loser_slot])) = 1
