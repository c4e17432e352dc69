WITH merged AS $game_correction_upsert,
  earlier AS $player_receiving,
  later AS (WITH stat_lines AS (FROM merged) SELECT * FROM $player_receiving)
SELECT season, player_id,
  CASE WHEN earlier.rec_games IS NULL THEN 'insert' WHEN later.rec_games IS NULL THEN 'delete'
    ELSE 'update' END AS change_type,
  earlier.rec_games AS old_rec_games, later.rec_games AS new_rec_games,
  earlier.rec_yds AS old_rec_yds, later.rec_yds AS new_rec_yds,
  earlier.team_rec_yds AS old_team_rec_yds, later.team_rec_yds AS new_team_rec_yds
FROM earlier FULL JOIN later USING (season, player_id)
WHERE old_rec_games IS DISTINCT FROM new_rec_games
   OR old_rec_yds <> new_rec_yds
   OR old_team_rec_yds <> new_team_rec_yds
