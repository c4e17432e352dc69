WITH fumbled AS (
  SELECT season, game_id, school, player_id,
    sum(amount) FILTER (stat_type = 'FUM') AS stat_fum,
    sum(amount) FILTER (stat_type = 'LOST') AS stat_lost,
    sum(amount) FILTER (stat_type = 'REC') AS stat_rec
  FROM $measured_lines
  WHERE category = 'fumbles'
  GROUP BY ALL
)
SELECT season, player_id, count(*) AS games,
  sum(COLUMNS('^(stat_|team_[^d])'))::BIGINT,
  sum(COLUMNS('^team_def_[^i]'))::DOUBLE,
  sum(team_def_int)::BIGINT AS team_def_int
FROM fumbled JOIN $team_totals USING (season, game_id, school)
GROUP BY season, player_id
