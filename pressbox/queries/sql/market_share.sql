SELECT season, player_id, player_name, school,
  receptions / team_receptions AS ms_rec,
  rec_yds / team_rec_yds AS ms_rec_yds,
  rec_tds / team_rec_tds AS ms_rec_td,
  rec_yds / team_attempts AS est_yprr,
  max(season) OVER (PARTITION BY player_id, player_name) AS max_season
FROM skill_seasons
