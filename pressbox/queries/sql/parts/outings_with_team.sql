-- Each player's game beside the team's.
SELECT * FROM $player_games JOIN $team_totals USING (season, game_id, school)
