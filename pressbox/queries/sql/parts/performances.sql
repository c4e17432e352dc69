-- Each player's yards per team-game in passing, rushing and receiving.
SELECT season, game_id, school, player_id, category, measure, sum(amount)::BIGINT AS yards
FROM $measured_lines
WHERE measure IN ('pass_yds', 'rush_yds', 'rec_yds')
GROUP BY ALL
