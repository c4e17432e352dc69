SELECT season, school, player_id,
  CASE
    WHEN (season, school, player_id) IN (SELECT (season, school, player_id) FROM rosters)
      THEN 'matched'
    WHEN (season, player_id) IN (SELECT (season, player_id) FROM rosters) THEN 'other_school'
    WHEN (season, school) IN (SELECT (season, school) FROM rosters) THEN 'unlisted'
    ELSE 'no_roster'
  END AS status,
  min(player_position) AS player_position
FROM $clean_lines LEFT JOIN $listings USING (season, school, player_id)
GROUP BY season, school, player_id
