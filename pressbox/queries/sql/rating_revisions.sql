WITH landed AS (
  SELECT season, entry->>'team' AS school, try_cast(entry->>'rating' AS DOUBLE) AS landed_rating
  FROM $feed_entries
  WHERE feed = 'rating' AND (entry->>'team') IS NOT NULL AND isfinite(landed_rating)
  QUALIFY 1 = row_number() OVER (
    PARTITION BY season, entry->>'team' ORDER BY fetched_at DESC, payload_id DESC, entry_no DESC
  )
), known AS (
  SELECT season, school, avg(DISTINCT rating) AS stored_rating
  FROM team_ratings
  WHERE isfinite(rating)
  GROUP BY ALL
)
SELECT season, school, stored_rating, landed_rating,
  round(landed_rating - stored_rating, 6) AS change
FROM landed LEFT JOIN known USING (season, school)
WHERE change IS DISTINCT FROM 0
