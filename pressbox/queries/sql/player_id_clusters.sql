WITH RECURSIVE described AS (
  SELECT player_id, season, school,
    nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'home_city']), ' ')), '')
  FROM rosters
), links AS (
  SELECT DISTINCT one.player_id, other.player_id AS linked_id
  FROM described AS one JOIN described AS other USING (school, first_name, last_name, home_city)
  WHERE abs(one.season - other.season) = 1
), reach(player_id, reached_id) AS (
  SELECT player_id, player_id FROM rosters
  UNION
  SELECT reach.player_id, linked_id FROM reach JOIN links ON links.player_id = reached_id
)
SELECT player_id, min(reached_id) AS person_id, count(*) AS id_count FROM reach GROUP BY player_id
