WITH catalogued AS (SELECT * FROM $clean_lines SEMI JOIN $catalogue USING (category))
SELECT season, game_id, school,
  COLUMNS('^team_[^d]')::BIGINT,
  COLUMNS('^team_def_[^i]')::DOUBLE,
  team_def_int::BIGINT AS team_def_int
FROM $team_totals SEMI JOIN catalogued USING (season, game_id, school)
