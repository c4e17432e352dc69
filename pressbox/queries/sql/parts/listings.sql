-- The roster rows with their position in normal form.
SELECT season, school, player_id,
  nullif(nullif(upper(trim(player_position, ' ')), ''), '?') AS player_position
FROM rosters
