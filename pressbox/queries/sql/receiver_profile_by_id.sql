SELECT player_id, arg_max(player_name, season) AS player_name, count(*) AS seasons,
  max(COLUMNS('^(rec.*)')) AS "\1_max",
  max(receptions / nullif(team_receptions, 0)) AS ms_rec_max,
  max(rec_yds / nullif(team_rec_yds, 0)) AS ms_rec_yds_max,
  max(rec_tds / nullif(team_rec_tds, 0)) AS ms_rec_td_max,
  max(rec_yds / nullif(team_attempts, 0)) AS est_yprr_max,
  sum(COLUMNS('^(rec.*)'))::BIGINT AS "\1_career",
  sum(receptions) / nullif(sum(team_receptions), 0) AS ms_rec_career,
  sum(rec_yds) / nullif(sum(team_rec_yds), 0) AS ms_rec_yds_career,
  sum(rec_tds) / nullif(sum(team_rec_tds), 0) AS ms_rec_td_career,
  sum(rec_yds) / nullif(sum(team_attempts), 0) AS est_yprr_career
FROM $season_records
GROUP BY player_id
HAVING max(receptions) > 30 AND max(season) > 2005
