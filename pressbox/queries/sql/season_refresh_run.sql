WITH refreshed AS $season_refresh_sink
SELECT * FROM (WITH stat_lines AS (FROM refreshed) SELECT * FROM $skill_stats)
