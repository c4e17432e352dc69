SELECT player_id, min(season) AS first_season, max(season) AS last_season,
  sum(def_games)::BIGINT AS def_games,
  sum(def_tot) AS def_tot, sum(def_tfl) AS def_tfl, sum(def_sacks) AS def_sacks,
  sum(def_pd) AS def_pd, sum(def_int)::BIGINT AS def_int,
  max(def_tot) AS def_tot_max, max(def_sacks) AS def_sacks_max,
  sum(def_tot) / nullif(sum(team_def_tot), 0) AS tackle_share,
  sum(def_sacks) / nullif(sum(team_def_sacks), 0) AS sack_share
FROM $player_defense
GROUP BY player_id
