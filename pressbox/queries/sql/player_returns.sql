SELECT season, player_id, sum(COLUMNS('^(punt|kick)_'))::BIGINT
FROM $player_games
WHERE 'puntReturns' IN categories OR 'kickReturns' IN categories
GROUP BY season, player_id
