SELECT player_id, season, player_name, school,
  COLUMNS('^(team_)?(completions|attempts|carries|fumbles|pass_|rush_|rec|punt_|kick_)')::BIGINT,
  COLUMNS('^def_[^i]')::DOUBLE,
  def_int::BIGINT AS def_int,
  COLUMNS('^team_def_')::DOUBLE,
  games::BIGINT AS games
FROM $primary_identity JOIN $exact_seasons USING (season, player_id)
