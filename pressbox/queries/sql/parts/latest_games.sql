-- Each landed game as its latest sound response has it.
SELECT * FROM $landed_games
QUALIFY rank() OVER (PARTITION BY season, game_id ORDER BY fetched_at DESC, payload_id DESC) = 1
