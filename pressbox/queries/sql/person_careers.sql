SELECT coalesce(person_id, player_id) AS person_id,
  count(DISTINCT player_id) AS ids_with_yards,
  min(season) AS first_season,
  max(season) AS last_season,
  sum(if(category = 'passing', yards, 0))::BIGINT AS pass_yds,
  sum(if(category = 'rushing', yards, 0))::BIGINT AS rush_yds,
  sum(if(category = 'receiving', yards, 0))::BIGINT AS rec_yds
FROM $performances LEFT JOIN $player_id_clusters USING (player_id)
GROUP BY 1
