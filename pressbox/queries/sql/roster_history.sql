WITH kept AS (
  SELECT * FROM $listings
  QUALIFY 1 = row_number() OVER (
    PARTITION BY player_id, season ORDER BY school, player_position NULLS LAST
  )
), marked AS (
  SELECT *,
    lag((season + 1, school, player_position)) OVER (PARTITION BY player_id ORDER BY season)
      IS DISTINCT FROM (season, school, player_position) AS starts_spell
  FROM kept
), numbered AS (
  SELECT *, count_if(starts_spell) OVER (PARTITION BY player_id ORDER BY season) AS spell
  FROM marked
)
SELECT player_id, min(season) AS from_season, max(season) AS to_season, school, player_position,
  spell = max(spell) OVER (PARTITION BY player_id) AS is_latest
FROM numbered
GROUP BY player_id, spell, school, player_position
