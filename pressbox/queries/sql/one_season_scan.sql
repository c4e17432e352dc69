SELECT season, school, count(DISTINCT game_id) AS games, count(*) AS line_count,
  school IN (SELECT school FROM $feed_entries WHERE feed = 'roster' AND season = 2019)
    AS roster_landed
FROM $clean_lines
WHERE season = 2019
GROUP BY season, school
