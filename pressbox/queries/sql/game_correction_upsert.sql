SELECT * FROM stat_lines ANTI JOIN $latest_games USING (season, game_id)
UNION ALL
SELECT * FROM $corrected_lines
