WITH sides AS (
  SELECT game_id, home_team AS team FROM games UNION SELECT game_id, away_team FROM games
)
SELECT school,
  (
    SELECT team FROM sides WHERE lower(trim(team, ' ')) = lower(trim(school, ' '))
    GROUP BY team ORDER BY count(*) DESC, team LIMIT 1
  ) AS scheduled_as,
  count(*) AS line_count
FROM stat_lines
WHERE school NOT IN (SELECT team FROM sides)
GROUP BY school
