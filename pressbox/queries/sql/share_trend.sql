WITH shares AS (
  SELECT season, player_id, rec_yds / team_rec_yds AS ms_rec_yds,
    cume_dist() OVER (PARTITION BY season ORDER BY ms_rec_yds) AS season_percentile
  FROM $season_records
  WHERE receptions > 0 AND team_rec_yds > 0
)
SELECT shares.*,
  earlier.ms_rec_yds AS prev_ms_rec_yds,
  shares.ms_rec_yds - earlier.ms_rec_yds AS share_change
FROM shares
LEFT JOIN shares AS earlier
  ON earlier.player_id = shares.player_id AND earlier.season = shares.season - 1
