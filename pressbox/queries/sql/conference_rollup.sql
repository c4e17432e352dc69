WITH placed AS (
  SELECT *,
    coalesce(
      CASE school WHEN home_team THEN home_conference WHEN away_team THEN away_conference END,
      'Unknown'
    ) AS conference
  FROM $team_totals LEFT JOIN (SELECT DISTINCT * FROM games) USING (season, game_id)
  WHERE 'passing' IN units OR 'rushing' IN units
)
SELECT
  CASE WHEN season IS NULL THEN 'all' WHEN conference IS NULL THEN 'season'
    WHEN school IS NULL THEN 'conference' ELSE 'school' END AS grain,
  season, conference, school,
  count(*) AS team_games,
  sum(team_attempts)::BIGINT AS attempts,
  sum(team_pass_yds)::BIGINT AS pass_yds,
  sum(team_carries)::BIGINT AS carries,
  sum(team_rush_yds)::BIGINT AS rush_yds,
  attempts / nullif(attempts + carries, 0) AS pass_rate
FROM placed
GROUP BY ROLLUP (season, conference, school)
HAVING team_games > 0
