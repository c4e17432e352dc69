SELECT * EXCLUDE (pass_games, team_completions),
  completions / attempts AS completion_rate,
  pass_yds / attempts AS yds_per_attempt,
  (8.4 * pass_yds + 330 * pass_tds + 100 * completions - 200 * pass_ints) / attempts AS efficiency
FROM $player_passing
WHERE attempts > 0
