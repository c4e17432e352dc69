WITH seasons AS (
  SELECT player_id, season, school,
    sum(sum(rush_yds + rec_yds)) OVER (PARTITION BY player_id, season)::BIGINT AS yards
  FROM $player_games
  GROUP BY player_id, season, school
  QUALIFY 1 = row_number() OVER (PARTITION BY player_id, season ORDER BY count(*) DESC, school)
)
SELECT player_id, season,
  lag(season) OVER career AS prev_season,
  lag(school) OVER career AS from_school,
  school AS to_school,
  lag(yards) OVER career AS yds_before,
  yards AS yds_after
FROM seasons
WINDOW career AS (PARTITION BY player_id ORDER BY season)
QUALIFY from_school <> to_school
