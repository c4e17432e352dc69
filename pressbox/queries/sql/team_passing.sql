SELECT season, game_id, school, COLUMNS('^team_(completions|attempts|pass_)')::BIGINT
FROM $team_totals
WHERE 'passing' IN units
