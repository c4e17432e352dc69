WITH lines AS MATERIALIZED $boxscore_ingest, entries AS (
  SELECT 'season_stats' AS dataset, season, json_object(
    'id', player_id, 'name', player_name, 'stat', stat_value, 'game.id', game_id,
    'game.teams.school', school, 'game.teams.categories.name', category,
    'game.teams.categories.types.name', stat_type, 'season', season
  ) AS entry
  FROM lines
  UNION ALL
  SELECT CASE feed WHEN 'schedule' THEN 'games' WHEN 'rating' THEN 'ratings' ELSE feed END,
    season, entry
  FROM $feed_entries AS landed
  WHERE season BETWEEN 2004 AND 2020
    AND (feed <> 'schedule' OR season_type IN ('regular', 'postseason'))
    AND (feed <> 'roster' OR EXISTS (
      FROM lines WHERE lines.season = landed.season AND lines.school = landed.school))
), cells AS (
  SELECT dataset, season, row_count, field.key AS field_name, field.value->>'$' AS cell,
    regexp_full_match(cell, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
  FROM (SELECT *, count(*) OVER (PARTITION BY dataset, season) AS row_count FROM entries),
    LATERAL json_each(entry) AS field
)
SELECT dataset, season, field_name, row_count, count(*) AS filled,
  sum(if(is_number, abs(try_cast(cell AS DOUBLE)), 0)) AS number_total,
  sum(if(is_number, 0, length(cell)))::BIGINT AS text_length
FROM cells
WHERE cell <> ''
GROUP BY ALL
