WITH fields AS (
  SELECT *,
    entry->>'id' AS whole_player_id, entry->>'year' AS whole_class_year,
    entry->>'jersey' AS whole_jersey, entry->>'height' AS whole_height,
    entry->>'weight' AS whole_weight
  FROM $feed_entries SEMI JOIN $clean_lines USING (season, school)
  WHERE feed = 'roster' AND season BETWEEN 2004 AND 2020
), digits AS (
  SELECT *, regexp_extract(COLUMNS('^whole_(.*)'), '^ *[+-]?\d+ *\z') AS "\1" FROM fields
)
SELECT payload_id, season, school,
  try_cast(player_id AS BIGINT) AS player_id,
  entry->>'first_name' AS first_name,
  entry->>'last_name' AS last_name,
  entry->>'position' AS player_position,
  try_cast(COLUMNS(['class_year', 'jersey', 'height', 'weight']) AS INT),
  entry->>'home_city' AS home_city,
  try_cast(entry->>'redshirt' AS BOOLEAN) AS redshirt
FROM digits
