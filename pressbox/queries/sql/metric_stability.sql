WITH records AS (
  SELECT player_id, season, max(COLUMNS('^(team_)?rec|^team_attempts')) FROM skill_seasons GROUP BY ALL
), metrics(metric) AS (
  VALUES ('ms_rec'), ('ms_rec_yds'), ('ms_rec_td'), ('est_yprr')
), ratios AS (
  SELECT player_id, season, receptions, metric,
    CASE metric
      WHEN 'ms_rec' THEN receptions / nullif(team_receptions, 0)
      WHEN 'ms_rec_yds' THEN rec_yds / nullif(team_rec_yds, 0)
      WHEN 'ms_rec_td' THEN rec_tds / nullif(team_rec_tds, 0)
      ELSE rec_yds / nullif(team_attempts, 0)
    END AS ratio
  FROM records, metrics
  WHERE ratio IS NOT NULL
), ranked AS (
  SELECT earlier.metric, later.metric AS next_metric, earlier.ratio AS x, later.ratio AS y,
    (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
    (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
  FROM ratios AS earlier
  JOIN ratios AS later ON later.player_id = earlier.player_id AND later.season = earlier.season + 1
  WHERE earlier.receptions > 30
  WINDOW by_x AS (PARTITION BY earlier.metric, later.metric ORDER BY earlier.ratio),
    by_y AS (PARTITION BY earlier.metric, later.metric ORDER BY later.ratio)
)
SELECT metric, next_metric, count(x) AS pairs,
  if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
  if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (FROM metrics, metrics AS others(next_metric))
LEFT JOIN ranked USING (metric, next_metric)
GROUP BY metric, next_metric
