SELECT 'boxscore' AS feed, season, season_type, week, NULL::VARCHAR AS school,
  count(payload_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM $scheduled_weeks
ANTI JOIN $landed_games USING (season, season_type, week)
LEFT JOIN boxscore_payloads USING (season, season_type, week)
GROUP BY ALL
UNION ALL
SELECT 'roster', season, NULL, NULL, school, count(payload_id), max(fetched_at)
FROM (SELECT DISTINCT season, school FROM $clean_lines WHERE season BETWEEN 2004 AND 2020)
ANTI JOIN (FROM $feed_entries WHERE feed = 'roster') USING (season, school)
LEFT JOIN roster_payloads USING (season, school)
GROUP BY ALL
