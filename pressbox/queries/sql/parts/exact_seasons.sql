-- The exact totals of each player-season with an appearance, in the order of the master table.
SELECT season, player_id,
  sum(COLUMNS('^(completions|attempts|pass_)')),
  sum(if('passing' IN categories, team_completions, 0)) AS team_completions,
  sum(COLUMNS('^(carries|rush_)')),
  sum(if('rushing' IN categories, COLUMNS('^team_(carries|rush_)'), 0)),
  sum(fumbles) AS fumbles,
  sum(COLUMNS('^rec')),
  sum(if('receiving' IN categories, COLUMNS('^team_(attempts|rec)'), 0)),
  sum(COLUMNS('^(punt|kick|def)_')),
  sum(if('defensive' IN categories, COLUMNS('^team_def_[^i]'), 0)),
  greatest(
    count_if('passing' IN categories), count_if('rushing' IN categories),
    count_if('receiving' IN categories), count_if('defensive' IN categories),
    count_if('interceptions' IN categories)
  ) AS games
FROM $outings_with_team
WHERE len(categories) > 0
GROUP BY season, player_id
