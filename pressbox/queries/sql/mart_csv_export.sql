WITH exported AS (
  SELECT 'player_season' AS output_name, * FROM $player_season
  UNION ALL BY NAME SELECT 'skill_stats' AS output_name, * FROM $skill_stats
  UNION ALL BY NAME SELECT 'qb_stats' AS output_name, * FROM $qb_stats
  UNION ALL BY NAME SELECT 'defense_stats' AS output_name, * FROM $defense_stats
)
SELECT output_name, season,
  count(*) AS row_count,
  count(DISTINCT player_id) AS players,
  sum(games)::BIGINT AS games_sum,
  sum(list_sum([*COLUMNS(* EXCLUDE (output_name, season, player_id, player_name, school))]))::BIGINT
    AS measure_sum
FROM exported
GROUP BY output_name, season
