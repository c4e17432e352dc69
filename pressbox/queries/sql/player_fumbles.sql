SELECT season, player_id, sum(fumbles)::BIGINT AS fumbles
FROM $player_games
WHERE 'fumbles' IN categories
GROUP BY ALL
