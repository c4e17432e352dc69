SELECT player_id AS player_id_max, player_name AS player_name_max,
  max(COLUMNS('^(rush_yds|rec.*|.*_return_yds|ms_.*|est_yprr)')) AS "\1_max"
FROM skill_seasons JOIN $market_share USING (season, player_id, player_name, school)
GROUP BY player_id, player_name
HAVING max(receptions) > 30
   AND NOT bool_or(isnan(ms_rec) OR isnan(ms_rec_yds) OR isnan(ms_rec_td) OR isnan(est_yprr))
