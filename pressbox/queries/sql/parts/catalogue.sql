-- The 26 measures.
SELECT *
FROM (VALUES
  ('passing', 'C/ATT', 'completions'), ('passing', 'C/ATT', 'attempts'),
  ('passing', 'YDS', 'pass_yds'), ('passing', 'TD', 'pass_tds'), ('passing', 'INT', 'pass_ints'),
  ('rushing', 'CAR', 'carries'), ('rushing', 'YDS', 'rush_yds'), ('rushing', 'TD', 'rush_tds'),
  ('receiving', 'REC', 'receptions'), ('receiving', 'YDS', 'rec_yds'),
  ('receiving', 'TD', 'rec_tds'),
  ('puntReturns', 'NO', 'punt_returns'), ('puntReturns', 'YDS', 'punt_return_yds'),
  ('puntReturns', 'TD', 'punt_return_tds'),
  ('kickReturns', 'NO', 'kick_returns'), ('kickReturns', 'YDS', 'kick_return_yds'),
  ('kickReturns', 'TD', 'kick_return_tds'),
  ('defensive', 'PD', 'def_pd'), ('defensive', 'QB HUR', 'def_qb_hur'),
  ('defensive', 'SACKS', 'def_sacks'), ('defensive', 'SOLO', 'def_solo'),
  ('defensive', 'TD', 'def_td'), ('defensive', 'TFL', 'def_tfl'), ('defensive', 'TOT', 'def_tot'),
  ('interceptions', 'INT', 'def_int'),
  ('fumbles', 'FUM', 'fumbles')
) AS catalogue(category, stat_type, measure)
