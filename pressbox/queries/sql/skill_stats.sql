SELECT season, player_id, player_name, school, games,
  carries, rush_yds, rush_tds, fumbles, team_carries, team_rush_yds, team_rush_tds,
  receptions, rec_yds, rec_tds, team_receptions, team_rec_yds, team_rec_tds, team_attempts,
  punt_returns, punt_return_yds, punt_return_tds, kick_returns, kick_return_yds, kick_return_tds
FROM $player_season
WHERE player_name IS NOT NULL
