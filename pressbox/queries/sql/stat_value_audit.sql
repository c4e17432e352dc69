SELECT season, category, stat_type, stat_value,
  if(stat_value IS NULL, 'missing', 'malformed') AS problem,
  count(*) AS line_count,
  min(game_id) AS first_game_id
FROM $measured_lines
WHERE measure <> 'attempts' AND well_formed IS NOT TRUE
GROUP BY ALL
