-- The entries of all sound schedule responses as typed rows.
WITH fields AS (
  SELECT *,
    entry->>'id' AS whole_game_id, entry->>'week' AS whole_week,
    entry->>'home_points' AS whole_home_points, entry->>'away_points' AS whole_away_points,
    entry->>'attendance' AS whole_attendance
  FROM $feed_entries
  WHERE feed = 'schedule'
), digits AS (
  SELECT *, regexp_extract(COLUMNS('^whole_(.*)'), '^ *[+-]?\d+ *\z') AS "\1" FROM fields
)
SELECT payload_id, season, season_type,
  try_cast(game_id AS BIGINT) AS game_id,
  try_cast(week AS INT) AS week,
  try_cast(entry->>'start_date' AS TIMESTAMPTZ) AS start_date,
  try_cast(entry->>'neutral_site' AS BOOLEAN) AS neutral_site,
  entry->>'home_team' AS home_team,
  entry->>'home_conference' AS home_conference,
  try_cast(home_points AS INT) AS home_points,
  entry->>'away_team' AS away_team,
  entry->>'away_conference' AS away_conference,
  try_cast(away_points AS INT) AS away_points,
  try_cast(attendance AS INT) AS attendance,
  entry->>'notes' AS notes,
  fetched_at, entry_no
FROM digits
