WITH judged AS (
  SELECT *,
    (season + 1, school, player_id) IN (SELECT (season, school, player_id) FROM rosters) AS is_back,
    (season + 1, school) IN (SELECT (season, school) FROM rosters) AS has_roster
  FROM $performances
)
SELECT season, school, category,
  sum(yards)::BIGINT AS yards,
  sum(if(is_back, yards, 0)) FILTER (has_roster)::BIGINT AS returning_yds,
  returning_yds / nullif(sum(yards), 0) AS returning_share
FROM judged
GROUP BY season, school, category
