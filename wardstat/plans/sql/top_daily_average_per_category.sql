SELECT category, year, area, CAST(total AS DOUBLE) / 365 AS daily_avg FROM (
  SELECT *, rank() OVER (PARTITION BY category, year ORDER BY total DESC) AS place
  FROM (SELECT category, year, area, SUM(occurrences) AS total FROM incident_counts GROUP BY category, year, area HAVING SUM(occurrences) IS NOT NULL))
WHERE place <= 3
ORDER BY category ASC NULLS LAST, year ASC NULLS LAST, place, area ASC NULLS LAST
