SELECT season, player_id, count(*) AS rush_games, sum(COLUMNS('^(team_)?(carries|rush_)'))::BIGINT
FROM $outings_with_team
WHERE 'rushing' IN categories
GROUP BY season, player_id
