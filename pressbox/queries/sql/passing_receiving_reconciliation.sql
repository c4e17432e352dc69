SELECT season, game_id, school,
  team_completions::BIGINT AS completions, team_receptions::BIGINT AS receptions,
  team_pass_yds::BIGINT AS pass_yds, team_rec_yds::BIGINT AS rec_yds,
  team_pass_tds::BIGINT AS pass_tds, team_rec_tds::BIGINT AS rec_tds,
  CASE WHEN 'passing' NOT IN units THEN 'no_passing'
    WHEN 'receiving' NOT IN units THEN 'no_receiving' ELSE 'mismatch' END AS problem
FROM $team_totals
WHERE completions <> receptions OR pass_yds <> rec_yds OR pass_tds <> rec_tds
