SELECT season, game_id, school,
  COLUMNS('^team_def_[^i]')::DOUBLE,
  team_def_int::BIGINT AS team_def_int
FROM $team_totals
WHERE 'defensive' IN units OR 'interceptions' IN units
