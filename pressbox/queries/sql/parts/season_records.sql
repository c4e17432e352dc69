-- The delivered season totals, reduced to one record per player and season.
SELECT player_id, season, min(player_name) AS player_name,
  max(COLUMNS(* EXCLUDE (player_id, season, player_name, school)))
FROM skill_seasons
GROUP BY player_id, season
