SELECT season, game_id, school, player_id, player_name, measure, amount::DOUBLE AS amount,
  CASE WHEN well_formed THEN 'ok' WHEN stat_value IS NULL THEN 'missing' ELSE 'malformed' END
    AS status
FROM $measured_lines
WHERE measure IS NOT NULL
