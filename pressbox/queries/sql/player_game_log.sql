SELECT * EXCLUDE (scrimmage_yds),
  row_number() OVER log::INT AS game_no,
  scrimmage_yds,
  sum(scrimmage_yds) OVER log::BIGINT AS running_yds,
  avg(scrimmage_yds) OVER (log ROWS 2 PRECEDING) AS last3_avg
FROM $scrimmage_outings
WINDOW log AS (PARTITION BY season, player_id ORDER BY start_date NULLS LAST, game_id)
