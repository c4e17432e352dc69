SELECT season, player_id, player_name, sum(games)::BIGINT AS games, sum(COLUMNS('def_'))::BIGINT
FROM $player_season
WHERE player_name IS NOT NULL
GROUP BY season, player_id, player_name
