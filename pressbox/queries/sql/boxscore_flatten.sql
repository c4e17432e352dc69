WITH chosen_games AS $landed_games
SELECT * FROM $flattened
