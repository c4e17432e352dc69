SELECT school, measure,
  row_number() OVER (
    PARTITION BY school, measure ORDER BY yards DESC, season, game_id, player_id
  )::INT AS place,
  yards, season, game_id, player_id
FROM $performances
WHERE yards > 0
QUALIFY place <= 3
