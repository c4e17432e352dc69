WITH receivers AS (
  SELECT player_id, player_name, max(season) AS last_season, max(receptions) AS receptions_max
  FROM skill_seasons
  GROUP BY ALL
  HAVING receptions_max > 30
), listed AS (
  SELECT lower(trim(player_name, ' ')) AS spelling,
    list(DISTINCT age) FILTER (isfinite(age)) AS ages
  FROM player_ages
  GROUP BY ALL
)
SELECT receivers.*,
  if(len(ages) = 1, ages[1], NULL) AS age,
  CASE WHEN spelling IS NULL THEN 'unlisted' WHEN len(ages) = 1 THEN 'matched'
    WHEN len(ages) > 1 THEN 'ambiguous' ELSE 'no_age' END AS status
FROM receivers LEFT JOIN listed ON spelling = lower(trim(player_name, ' '))
