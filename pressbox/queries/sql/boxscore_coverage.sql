WITH boxed AS (
  SELECT season, game_id, count(*) AS lines, list(DISTINCT school) AS schools
  FROM stat_lines
  GROUP BY ALL
)
SELECT season, game_id, coalesce(lines, 0) AS line_count,
  CASE
    WHEN home_team IS NULL THEN 'unscheduled'
    WHEN lines IS NULL AND (home_points IS NULL OR away_points IS NULL) THEN 'unplayed'
    WHEN lines IS NULL THEN 'missing'
    WHEN home_team IN schools AND away_team IN schools THEN 'complete'
    ELSE 'partial'
  END AS status
FROM boxed FULL JOIN (SELECT DISTINCT * FROM games) USING (season, game_id)
