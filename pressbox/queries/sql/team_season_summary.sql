WITH yards AS $game_yards, boxed AS (
  SELECT results.*, own.yards AS gained, other.yards AS allowed
  FROM $results AS results
  LEFT JOIN yards AS own USING (season, game_id, school)
  LEFT JOIN yards AS other
    ON (other.season, other.game_id, other.school) = (results.season, results.game_id, opponent)
)
SELECT season, school,
  count(*) FILTER (scored > conceded) AS wins,
  count(*) FILTER (scored < conceded) AS losses,
  count(*) FILTER (scored = conceded) AS ties,
  sum(scored)::BIGINT AS points_for,
  sum(conceded)::BIGINT AS points_against,
  count(gained + allowed) AS boxed_games,
  sum(if(gained + allowed IS NULL, 0, gained))::BIGINT AS yds_for,
  sum(if(gained + allowed IS NULL, 0, allowed))::BIGINT AS yds_against
FROM boxed
GROUP BY ALL
