WITH RECURSIVE links AS (
  SELECT DISTINCT season, school, opponent FROM $results
), reach(season, school, reached) AS (
  SELECT season, school, school FROM links
  UNION
  SELECT reach.season, reach.school, opponent
  FROM reach JOIN links ON links.season = reach.season AND links.school = reached
)
SELECT season, school, min(reached) AS component, count(*) AS component_size FROM reach GROUP BY ALL
