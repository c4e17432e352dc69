-- Every entry of every sound schedule, rating and roster response.
WITH responses AS (
  SELECT 'schedule' AS feed, * FROM schedule_payloads
  UNION ALL BY NAME SELECT 'rating' AS feed, * FROM rating_payloads
  UNION ALL BY NAME SELECT 'roster' AS feed, * FROM roster_payloads
), parsed AS (
  SELECT * EXCLUDE (body), json_extract(if(json_valid(body), body, NULL), '$[*]') AS entries
  FROM responses
)
SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
FROM parsed
WHERE list_bool_and([coalesce(json_type(entry), '') = 'OBJECT' FOR entry IN entries])
