-- Each clean line with its measure, null if uncatalogued, and its exact amount.
-- A C/ATT line gives two rows.
WITH judged AS (
  SELECT *,
    regexp_full_match(stat_value, CASE
      WHEN category = 'passing' AND stat_type = 'C/ATT' THEN ' *[+-]?\d{1,9} */ *[+-]?\d{1,9} *'
      WHEN category = 'defensive' THEN ' *[+-]?\d{1,9}(\.\d+)? *'
      ELSE ' *[+-]?\d{1,9} *'
    END) AS well_formed
  FROM $clean_lines LEFT JOIN $catalogue USING (category, stat_type)
)
SELECT *,
  CASE WHEN well_formed THEN trim(split_part(stat_value, '/', if(measure = 'attempts', 2, 1)))
    ELSE '0' END::DECIMAL(30, 18) AS amount,
  measure IS NOT NULL OR category IN ('defensive', 'interceptions', 'fumbles') AS appears
FROM judged
