SELECT year, string_agg(COALESCE(area, 'null'), ' ' ORDER BY pos) AS areas FROM (
  SELECT year, area, row_number() OVER (PARTITION BY year ORDER BY total DESC, area ASC NULLS LAST) AS pos
  FROM (SELECT year, area, SUM(occurrences) AS total FROM incident_counts GROUP BY year, area)
  WHERE total IS NOT NULL)
WHERE pos <= 3
GROUP BY year
