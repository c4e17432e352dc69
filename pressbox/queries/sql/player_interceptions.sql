SELECT season, player_id, count(*) AS int_games, sum(def_int)::BIGINT AS def_int
FROM $player_games
WHERE 'interceptions' IN categories
GROUP BY ALL
