SELECT event, (row_number() OVER (PARTITION BY event ORDER BY tourns_won DESC, name))::INT AS position,
       name, tourns_won, tourns_attended, tourns_won / tourns_attended AS win_rate
FROM ${gold_most_wins}
WHERE name <> ''
QUALIFY position <= 20
