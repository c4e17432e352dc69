SELECT * REPLACE (
  nullif(school, '') AS school, nullif(player_name, '') AS player_name,
  nullif(category, '') AS category, nullif(stat_type, '') AS stat_type,
  nullif(stat_value, '') AS stat_value
)
FROM stat_lines
