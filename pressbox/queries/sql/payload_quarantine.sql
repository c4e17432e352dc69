WITH readable AS (
  SELECT payload_id, json_extract(if(json_valid(body), body, NULL), '$[*]') AS entries
  FROM boxscore_payloads
  WHERE json_type(if(json_valid(body), body, NULL)) = 'ARRAY'
),
game AS (SELECT payload_id, unnest(entries) AS item FROM readable),
team AS (SELECT payload_id, unnest(json_extract(item, '$.teams[*]')) AS item FROM game),
unit AS (SELECT payload_id, unnest(json_extract(item, '$.categories[*]')) AS item FROM team),
kind AS (SELECT payload_id, unnest(json_extract(item, '$.types[*]')) AS item FROM unit),
athlete AS (SELECT payload_id, unnest(json_extract(item, '$.athletes[*]')) AS item FROM kind),
tests(payload_id, passed) AS (
  SELECT payload_id,
    try_cast(regexp_extract(item->>'id', '^ *[+-]?\d+ *\z') AS BIGINT) IS NOT NULL
  FROM (FROM game UNION ALL FROM athlete)
  UNION ALL SELECT payload_id, json_type(item, '$.teams') = 'ARRAY' FROM game
  UNION ALL SELECT payload_id, json_type(item, '$.school') = 'VARCHAR' FROM team
  UNION ALL SELECT payload_id, json_type(item, '$.categories') = 'ARRAY' FROM team
  UNION ALL SELECT payload_id, json_type(item, '$.name') = 'VARCHAR' FROM unit
  UNION ALL SELECT payload_id, json_type(item, '$.types') = 'ARRAY' FROM unit
  UNION ALL SELECT payload_id, json_type(item, '$.name') = 'VARCHAR' FROM kind
  UNION ALL SELECT payload_id, json_type(item, '$.athletes') = 'ARRAY' FROM kind
),
judged AS (
  SELECT payload_id, season, season_type, week,
    CASE
      WHEN payload_id NOT IN (SELECT payload_id FROM readable) THEN 'unreadable'
      WHEN payload_id IN (SELECT payload_id FROM tests WHERE passed IS NOT TRUE) THEN 'incomplete'
      WHEN payload_id NOT IN (SELECT payload_id FROM athlete) THEN 'empty'
    END AS reason
  FROM boxscore_payloads
)
SELECT * FROM judged WHERE reason IS NOT NULL
