WITH skill_seasons AS $skill_stats
SELECT * FROM $receiver_profile
