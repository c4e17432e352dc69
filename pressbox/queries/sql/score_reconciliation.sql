SELECT season, game_id, school,
  sum(rush_tds + rec_tds + punt_return_tds + kick_return_tds)::BIGINT AS touchdowns,
  scored::BIGINT AS points
FROM $player_games JOIN $results USING (season, game_id, school)
GROUP BY ALL
HAVING 6 * touchdowns > points
