SELECT season, player_id,
  count(*) FILTER ('defensive' IN categories) AS def_games,
  count(*) FILTER ('interceptions' IN categories) AS int_games,
  sum(COLUMNS('^def_[^i]'))::DOUBLE,
  sum(def_int)::BIGINT AS def_int,
  sum(if('defensive' IN categories, COLUMNS('^team_def_[^i]'), 0))::DOUBLE
FROM $outings_with_team
WHERE 'defensive' IN categories OR 'interceptions' IN categories
GROUP BY season, player_id
