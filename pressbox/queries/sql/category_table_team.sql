SELECT season, game_id, school,
  sum(amount) FILTER (stat_type = 'INT')::BIGINT AS stat_int,
  sum(amount) FILTER (stat_type = 'YDS')::BIGINT AS stat_yds,
  sum(amount) FILTER (stat_type = 'TD')::BIGINT AS stat_td
FROM $measured_lines
WHERE category = 'interceptions'
GROUP BY ALL
