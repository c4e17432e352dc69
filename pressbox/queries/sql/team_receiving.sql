SELECT season, game_id, school, COLUMNS('^team_rec')::BIGINT
FROM $team_totals
WHERE 'receiving' IN units
