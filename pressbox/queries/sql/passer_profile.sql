WITH seasons AS $passer_rating, careers AS (
  SELECT player_id, min(season) AS first_season, max(season) AS last_season,
    sum(COLUMNS('^(completions|attempts|pass_)'))::BIGINT
  FROM seasons
  GROUP BY player_id
), peaks AS (
  SELECT player_id, efficiency AS peak_efficiency, season AS peak_season
  FROM seasons
  WHERE attempts >= 100
  QUALIFY 1 = row_number() OVER (PARTITION BY player_id ORDER BY round(efficiency, 9) DESC, season)
)
SELECT careers.*,
  completions / attempts AS completion_rate,
  pass_yds / attempts AS yds_per_attempt,
  (8.4 * pass_yds + 330 * pass_tds + 100 * completions - 200 * pass_ints) / attempts AS efficiency,
  peak_efficiency, peak_season
FROM careers LEFT JOIN peaks USING (player_id)
