SELECT season, game_id, school, team_def_int::BIGINT AS team_def_int
FROM $team_totals
WHERE 'interceptions' IN units
