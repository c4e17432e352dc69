-- Each scheduled game in which a player ran or received.
SELECT season, player_id, game_id, season_type, week, start_date,
  sum(if(stat_type = 'YDS', amount, 0))::BIGINT AS scrimmage_yds
FROM $measured_lines JOIN (SELECT DISTINCT * FROM games) USING (season, game_id)
WHERE appears AND category IN ('rushing', 'receiving')
GROUP BY ALL
