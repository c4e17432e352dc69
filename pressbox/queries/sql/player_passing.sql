SELECT season, player_id, count(*) AS pass_games,
  sum(COLUMNS('^(completions|attempts|pass_|team_completions)'))::BIGINT
FROM $outings_with_team
WHERE 'passing' IN categories
GROUP BY season, player_id
