SELECT season, player_id, count(*) AS rec_games,
  sum(COLUMNS('^(rec|team_attempts|team_rec)'))::BIGINT
FROM $outings_with_team
WHERE 'receiving' IN categories
GROUP BY season, player_id
