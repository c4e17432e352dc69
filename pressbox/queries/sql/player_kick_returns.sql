SELECT season, player_id, sum(COLUMNS('^kick_'))::BIGINT
FROM $player_games
WHERE 'kickReturns' IN categories
GROUP BY season, player_id
