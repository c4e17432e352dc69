WITH groups AS (
  SELECT season, school, coalesce(player_position, 'UNKNOWN') AS player_position,
    count(DISTINCT player_id) AS players,
    sum(receptions)::BIGINT AS receptions,
    sum(rec_yds)::BIGINT AS rec_yds
  FROM $player_games JOIN $roster_match USING (season, school, player_id)
  WHERE 'receiving' IN categories
  GROUP BY 1, 2, 3
)
SELECT *, rec_yds / nullif(sum(rec_yds) OVER (PARTITION BY season, school), 0) AS yds_share
FROM groups
