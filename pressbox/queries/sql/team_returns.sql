SELECT season, game_id, school, category,
  sum(if(stat_type = 'NO', amount, 0))::BIGINT AS team_returns,
  sum(if(stat_type = 'YDS', amount, 0))::BIGINT AS team_return_yds,
  sum(if(stat_type = 'TD', amount, 0))::BIGINT AS team_return_tds
FROM $measured_lines
WHERE appears AND category IN ('puntReturns', 'kickReturns')
GROUP BY ALL
