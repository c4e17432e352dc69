WITH counted AS (
  SELECT feed, season, entry, count(*) OVER (PARTITION BY feed, season) AS entries
  FROM $feed_entries
)
SELECT feed, season, field.key AS field_name, entries,
  count(*) AS present,
  count(*) FILTER (field.type = 'NULL') AS null_values,
  count(*) FILTER (field.type = 'VARCHAR') AS text_values,
  count(*) FILTER (field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values
FROM counted, LATERAL json_each(entry) AS field
GROUP BY ALL
