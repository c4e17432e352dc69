SELECT payload_id, season, entry->>'team' AS school, entry->>'conference' AS conference,
  if(isfinite(try_cast(entry->>'rating' AS DOUBLE)), try_cast(entry->>'rating' AS DOUBLE), NULL)
    AS rating
FROM $feed_entries
WHERE feed = 'rating' AND season BETWEEN 2004 AND 2020
