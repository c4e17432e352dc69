WITH chosen_games AS (
  SELECT * FROM $landed_games SEMI JOIN $scheduled_weeks USING (season, season_type, week)
  QUALIFY rank() OVER (PARTITION BY season, game_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), stat_lines AS (
  SELECT * EXCLUDE (payload_id, season_type, week) FROM $flattened
)
SELECT * FROM $clean_lines
