-- Every game entry of every sound box-score response.
WITH sound AS (
  SELECT * EXCLUDE (body), json_extract(if(json_valid(body), body, NULL), '$[*]') AS entries
  FROM boxscore_payloads ANTI JOIN $payload_quarantine USING (payload_id)
), listed AS (
  SELECT * EXCLUDE (entries), unnest(entries) AS game, generate_subscripts(entries, 1) AS game_no
  FROM sound
)
SELECT * EXCLUDE (game),
  (game->>'id')::BIGINT AS game_id,
  from_json(game->'teams', '[{"school": "VARCHAR", "categories": [{"name": "VARCHAR", "types": [
    {"name": "VARCHAR", "athletes": [{"id": "VARCHAR", "name": "VARCHAR", "stat": "VARCHAR"}]}
  ]}]}]') AS teams
FROM listed
