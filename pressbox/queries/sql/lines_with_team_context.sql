SELECT lines.*, coalesce(COLUMNS('^team_'), 0)
FROM $clean_lines AS lines LEFT JOIN $team_game USING (season, game_id, school)
