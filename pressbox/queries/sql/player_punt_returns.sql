SELECT season, player_id, sum(COLUMNS('^punt_'))::BIGINT
FROM $player_games
WHERE 'puntReturns' IN categories
GROUP BY season, player_id
