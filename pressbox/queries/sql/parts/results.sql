-- Each played game twice, once from each team's view.
WITH played AS (
  SELECT DISTINCT * FROM games
  WHERE home_points IS NOT NULL AND away_points IS NOT NULL AND home_team <> away_team
)
SELECT season, game_id, season_type, week, home_team AS school, away_team AS opponent,
  home_points AS scored, away_points AS conceded
FROM played
UNION ALL
SELECT season, game_id, season_type, week, away_team, home_team, away_points, home_points
FROM played
