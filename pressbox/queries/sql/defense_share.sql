SELECT season, player_id, def_games,
  def_tot / nullif(team_def_tot, 0) AS tackle_share,
  def_sacks / nullif(team_def_sacks, 0) AS sack_share,
  def_tfl / nullif(team_def_tfl, 0) AS tfl_share,
  def_pd / nullif(team_def_pd, 0) AS pd_share
FROM $player_defense
WHERE def_games > 0
