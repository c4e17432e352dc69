SELECT season, player_id, player_name, school,
  count(DISTINCT game_id) AS identity_games,
  count(*) OVER (PARTITION BY season, player_id) AS identities
FROM $clean_lines
GROUP BY season, player_id, player_name, school
QUALIFY 1 = row_number() OVER (
  PARTITION BY season, player_id ORDER BY identity_games DESC, player_name NULLS LAST, school
)
