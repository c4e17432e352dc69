SELECT player_id AS player_id_career,
  sum(COLUMNS('^(games|carries|rush_.*|fumbles|rec.*|punt_.*|kick_.*)'))::BIGINT AS "\1_career",
  sum(receptions) / sum(team_receptions) AS ms_rec_career,
  sum(rec_yds) / sum(team_rec_yds) AS ms_rec_yds_career,
  sum(rec_tds) / sum(team_rec_tds) AS ms_rec_td_career,
  sum(rec_yds) / sum(team_attempts) AS est_yprr_career
FROM skill_seasons
GROUP BY player_id, player_name
HAVING max(season) > 2005
