WITH fresh AS (SELECT * FROM $boxscore_ingest WHERE season = 2020)
SELECT * FROM stat_lines ANTI JOIN fresh USING (season)
UNION ALL
SELECT * FROM fresh
