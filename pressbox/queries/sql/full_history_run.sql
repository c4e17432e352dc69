WITH stat_lines AS $boxscore_ingest
SELECT * FROM $player_season
