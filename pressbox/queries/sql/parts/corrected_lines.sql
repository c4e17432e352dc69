-- The clean lines of the latest version of each landed game.
WITH chosen_games AS $latest_games,
  stat_lines AS (SELECT * EXCLUDE (payload_id, season_type, week) FROM $flattened)
SELECT * FROM $clean_lines
