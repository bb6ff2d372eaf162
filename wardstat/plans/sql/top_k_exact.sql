SELECT year, area, total FROM (
  SELECT year, area, total, row_number() OVER (PARTITION BY year ORDER BY total DESC, area ASC NULLS LAST) AS pos
  FROM (SELECT year, area, CAST(SUM(occurrences) AS BIGINT) AS total FROM incident_counts GROUP BY year, area)
  WHERE total IS NOT NULL)
WHERE pos <= 3
