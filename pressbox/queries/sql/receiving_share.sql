WITH receivers AS (
  SELECT season, school, player_id, count(*) AS rec_games,
    sum(rec_yds)::BIGINT AS rec_yds, sum(team_rec_yds)::BIGINT AS team_rec_yds
  FROM $outings_with_team
  WHERE 'receiving' IN categories
  GROUP BY ALL
)
SELECT *,
  sum(rec_yds) OVER (PARTITION BY season, school)::BIGINT AS school_rec_yds,
  rec_yds / team_rec_yds AS ms_rec_yds,
  rec_yds / school_rec_yds AS season_share
FROM receivers
