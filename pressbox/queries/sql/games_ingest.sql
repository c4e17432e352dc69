SELECT * EXCLUDE (fetched_at, entry_no)
FROM $schedule_entries
WHERE season BETWEEN 2004 AND 2020 AND season_type IN ('regular', 'postseason')
