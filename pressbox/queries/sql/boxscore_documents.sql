SELECT payload_id, game_no::INT AS game_no, season, season_type, week, game_id, teams
FROM $landed_games
