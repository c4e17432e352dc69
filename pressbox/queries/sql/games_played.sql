SELECT season, player_id,
  count(*) FILTER ('passing' IN categories) AS pass_games,
  count(*) FILTER ('rushing' IN categories) AS rush_games,
  count(*) FILTER ('receiving' IN categories) AS rec_games,
  count(*) FILTER ('defensive' IN categories) AS def_games,
  count(*) FILTER ('interceptions' IN categories) AS int_games,
  greatest(pass_games, rush_games, rec_games, def_games, int_games) AS games,
  count(*) AS games_any
FROM $player_games
GROUP BY season, player_id
