WITH known AS (
  SELECT DISTINCT game_id, season, season_type, week, start_date,
    home_team, away_team, home_points, away_points
  FROM games
), updates AS (
  SELECT game_id, season, season_type, week, start_date,
    home_team, away_team, home_points, away_points
  FROM $schedule_entries
  WHERE game_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY game_id ORDER BY fetched_at DESC, payload_id DESC, entry_no DESC
  )
), changed AS (
  FROM updates EXCEPT FROM known
)
SELECT *, if(game_id IN (SELECT game_id FROM known), 'updated', 'inserted') AS change_type
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM known ANTI JOIN changed USING (game_id)
