WITH numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY player_id ORDER BY season, start_date NULLS LAST, game_id) AS n
  FROM $scrimmage_outings
), big_days AS (
  SELECT *, n - row_number() OVER (PARTITION BY player_id ORDER BY n) AS streak
  FROM numbered
  WHERE scrimmage_yds >= 100
)
SELECT player_id, arg_min(game_id, n) AS first_game_id, arg_max(game_id, n) AS last_game_id,
  min(season) AS first_season, count(*) AS outings, sum(scrimmage_yds)::BIGINT AS total_yds
FROM big_days
GROUP BY player_id, streak
HAVING outings >= 2
