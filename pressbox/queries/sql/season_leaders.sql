SELECT season, measure, player_id, sum(amount)::DOUBLE AS total,
  rank() OVER (PARTITION BY season, measure ORDER BY sum(amount) DESC)::INT AS leader_rank
FROM $measured_lines
WHERE measure
  IN ('pass_yds', 'rush_yds', 'rec_yds', 'receptions', 'def_tot', 'def_sacks', 'def_int')
GROUP BY season, measure, player_id
HAVING total > 0
QUALIFY leader_rank <= 10
