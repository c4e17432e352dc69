WITH expected AS (
  SELECT DISTINCT season, game_id, school, player_id, category, catalogue.stat_type
  FROM $measured_lines AS lines JOIN $catalogue AS catalogue USING (category)
  WHERE lines.measure IS NOT NULL
), counted AS (
  SELECT season, game_id, school, player_id, category, stat_type,
    count(boxed) AS copies, count(DISTINCT boxed) AS distinct_values
  FROM expected
  LEFT JOIN (SELECT *, [stat_value] AS boxed FROM $clean_lines)
    USING (season, game_id, school, player_id, category, stat_type)
  GROUP BY ALL
)
SELECT * EXCLUDE (copies, distinct_values),
  CASE distinct_values WHEN 0 THEN 'missing' WHEN 1 THEN 'repeated' ELSE 'conflicting' END
    AS problem,
  copies, distinct_values
FROM counted
WHERE copies <> 1
