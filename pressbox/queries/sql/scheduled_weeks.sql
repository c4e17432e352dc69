WITH weeks AS (
  SELECT season, season_type, week, count(DISTINCT game_id) AS games
  FROM $games_ingest
  WHERE week IS NOT NULL AND (season_type = 'regular' OR week < 3)
  GROUP BY ALL
)
SELECT season, season_type, week, games, count(payload_id) AS payloads
FROM weeks LEFT JOIN boxscore_payloads USING (season, season_type, week)
GROUP BY ALL
