SELECT season, game_id, school, COLUMNS('^team_(carries|rush_)')::BIGINT
FROM $team_totals
WHERE 'rushing' IN units
