SELECT season, player_id, player_name,
  sum(games)::BIGINT AS games,
  sum(COLUMNS('^(completions|attempts|pass_|carries|rush_|fumbles)'))::BIGINT,
  sum(COLUMNS('^team_(carries|rush_)'))::BIGINT
FROM $player_season
WHERE player_name IS NOT NULL
GROUP BY season, player_id, player_name
