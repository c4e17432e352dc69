WITH judged AS (
  SELECT *,
    receptions > 30 AND team_rec_yds > 0 AND 5 * rec_yds >= team_rec_yds AS is_breakout,
    row_number() OVER (PARTITION BY player_id ORDER BY season) AS year_no
  FROM $season_records
)
SELECT player_id,
  min(season) AS first_season,
  min(season) FILTER (is_breakout) AS breakout_season,
  min(year_no) FILTER (is_breakout) AS career_year,
  arg_min(rec_yds / nullif(team_rec_yds, 0), season) FILTER (is_breakout) AS ms_rec_yds,
  count(*) FILTER (is_breakout) AS breakout_seasons
FROM judged
GROUP BY player_id
HAVING breakout_seasons > 0
