WITH responses AS (
  SELECT 'boxscore' AS feed, * FROM boxscore_payloads
  UNION ALL BY NAME SELECT 'schedule' AS feed, * FROM schedule_payloads
  UNION ALL BY NAME SELECT 'rating' AS feed, * FROM rating_payloads
  UNION ALL BY NAME SELECT 'roster' AS feed, * FROM roster_payloads
), chosen_games AS (
  SELECT * FROM $landed_games SEMI JOIN $scheduled_weeks USING (season, season_type, week)
  QUALIFY rank() OVER (PARTITION BY season, game_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), stat_lines AS $flattened,
new_lines AS $clean_lines,
sound AS (
  SELECT feed, payload_id, count(*) AS row_count FROM $feed_entries GROUP BY ALL
  UNION ALL
  SELECT 'boxscore', payload_id, count(player_id)
  FROM (SELECT DISTINCT payload_id FROM $landed_games) LEFT JOIN new_lines USING (payload_id)
  GROUP BY ALL
), wanted AS (
  SELECT feed, payload_id FROM responses
  WHERE season BETWEEN 2004 AND 2020
    AND (feed = 'rating' OR feed = 'schedule' AND season_type IN ('regular', 'postseason'))
  UNION ALL
  SELECT feed, payload_id FROM responses SEMI JOIN $scheduled_weeks USING (season, season_type, week)
  UNION ALL
  SELECT feed, payload_id FROM responses SEMI JOIN new_lines USING (season, school)
)
SELECT feed, payload_id, season, season_type, week, school, fetched_at,
  CASE
    WHEN sound.feed IS NULL THEN 'quarantined' WHEN wanted.feed IS NULL THEN 'skipped' ELSE 'taken'
  END AS status,
  if(status = 'taken', sound.row_count, 0) AS row_count
FROM responses
LEFT JOIN sound USING (feed, payload_id)
LEFT JOIN wanted USING (feed, payload_id)
