-- The lines of a table named chosen_games, which the enclosing query has to define.
SELECT payload_id, season_type, week, season, game_id, school,
  athlete.id::BIGINT AS player_id, athlete.name AS player_name,
  category, stat_type, athlete.stat AS stat_value
FROM (
  SELECT * EXCLUDE (kind), kind.name AS stat_type, unnest(kind.athletes) AS athlete FROM (
    SELECT * EXCLUDE (unit), unit.name AS category, unnest(unit.types) AS kind FROM (
      SELECT * EXCLUDE (team), team.school, unnest(team.categories) AS unit FROM (
        SELECT * EXCLUDE (teams), unnest(teams) AS team FROM chosen_games
      )
    )
  )
)
