SELECT * EXCLUDE (player_id_career)
FROM $season_peak JOIN $career ON player_id_max = player_id_career
