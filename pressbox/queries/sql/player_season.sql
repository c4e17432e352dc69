SELECT player_id, season, player_name, school,
  trunc(COLUMNS(totals.* EXCLUDE (season, player_id)))::BIGINT
FROM (SELECT DISTINCT season, player_id, player_name, school FROM $clean_lines)
JOIN $exact_seasons AS totals USING (season, player_id)
