WITH ratings AS (
  SELECT season, school AS opponent, avg(DISTINCT rating) AS rating
  FROM team_ratings
  WHERE isfinite(team_ratings.rating)
  GROUP BY ALL
), fixtures AS (
  SELECT season,
    unnest([home_team, away_team]) AS school, unnest([away_team, home_team]) AS opponent,
    home_points IS NOT NULL AND away_points IS NOT NULL AS played
  FROM (SELECT DISTINCT * FROM games WHERE home_team <> away_team)
)
SELECT season, school,
  count(*) FILTER (played) AS played_games,
  count(rating) FILTER (played) AS played_rated,
  round(avg(rating) FILTER (played), 6) AS played_sos,
  count(*) FILTER (NOT played) AS remaining_games,
  count(rating) FILTER (NOT played) AS remaining_rated,
  round(avg(rating) FILTER (NOT played), 6) AS remaining_sos,
  round(avg(rating), 6) AS overall_sos
FROM fixtures LEFT JOIN ratings USING (season, opponent)
GROUP BY ALL
