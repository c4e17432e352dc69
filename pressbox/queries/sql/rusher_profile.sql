SELECT player_id,
  sum(COLUMNS('^(carries|rush_|fumbles)'))::BIGINT,
  sum(rush_yds) / sum(carries) AS yds_per_carry,
  sum(carries) / nullif(sum(team_carries), 0) AS carry_share,
  sum(rush_yds) / nullif(sum(team_rush_yds), 0) AS rush_yds_share,
  max(carries / nullif(team_carries, 0)) AS peak_carry_share,
  first(season ORDER BY carries / nullif(team_carries, 0) DESC, season) FILTER (team_carries <> 0)
    AS peak_season
FROM $season_records
GROUP BY player_id
HAVING sum(carries) > 0
