-- Each player's measures in each team-game with a clean line, and the categories taken part in.
WITH amounts AS (
  PIVOT (SELECT season, game_id, school, player_id, measure, amount FROM $measured_lines)
  ON measure IN (
    completions, attempts, pass_yds, pass_tds, pass_ints, carries, rush_yds, rush_tds,
    receptions, rec_yds, rec_tds, punt_returns, punt_return_yds, punt_return_tds,
    kick_returns, kick_return_yds, kick_return_tds,
    def_pd, def_qb_hur, def_sacks, def_solo, def_td, def_tfl, def_tot, def_int, fumbles
  )
  USING sum(amount)
), appearances AS (
  SELECT season, game_id, school, player_id,
    coalesce(list(DISTINCT category) FILTER (appears), []) AS categories
  FROM $measured_lines
  GROUP BY ALL
)
SELECT season, game_id, school, player_id, categories,
  coalesce(COLUMNS(amounts.* EXCLUDE (season, game_id, school, player_id)), 0)
FROM amounts JOIN appearances USING (season, game_id, school, player_id)
