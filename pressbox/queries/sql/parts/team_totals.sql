-- The exact team_ totals of each team-game with a clean line.
SELECT season, game_id, school,
  list_distinct(flatten(list(categories))) AS units,
  sum(COLUMNS('^(completions|attempts|carries|receptions|(pass|rush|rec|def)_.*)')) AS "team_\1"
FROM $player_games
GROUP BY season, game_id, school
