-- The stat lines without placeholders.
SELECT *
FROM stat_lines
WHERE (player_name IS NULL OR player_name NOT IN (' Team', 'Team', '- Team'))
  AND stat_value IS DISTINCT FROM '--'
