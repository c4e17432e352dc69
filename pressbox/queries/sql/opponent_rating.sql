WITH ratings AS (
  SELECT season, school AS opponent, avg(DISTINCT rating) AS rating
  FROM team_ratings
  WHERE isfinite(team_ratings.rating)
  GROUP BY ALL
), met AS (
  SELECT DISTINCT season, player_id, category, game_id, school,
    CASE school WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent
  FROM $measured_lines LEFT JOIN games USING (season, game_id)
  WHERE appears AND category IN ('passing', 'rushing', 'receiving')
)
SELECT season, player_id, category, count(*) AS games, count(rating) AS rated_games,
  round(avg(rating), 6) AS opp_rating
FROM met LEFT JOIN ratings USING (season, opponent)
GROUP BY ALL
