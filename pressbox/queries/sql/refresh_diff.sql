WITH both_sides AS (
  SELECT *, true AS is_stored FROM $clean_lines SEMI JOIN $latest_games USING (season, game_id)
  UNION ALL
  SELECT *, false FROM $corrected_lines SEMI JOIN stat_lines USING (season, game_id)
)
SELECT * EXCLUDE (is_stored),
  count(*) FILTER (is_stored) AS stored_copies,
  count(*) FILTER (NOT is_stored) AS landed_copies
FROM both_sides
GROUP BY ALL
HAVING stored_copies <> landed_copies
