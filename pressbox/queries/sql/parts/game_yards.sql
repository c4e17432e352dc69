-- Passing plus rushing yards of each team-game with a line of either.
SELECT season, game_id, school, sum(amount)::BIGINT AS yards
FROM $measured_lines
WHERE measure IN ('pass_yds', 'rush_yds')
GROUP BY ALL
