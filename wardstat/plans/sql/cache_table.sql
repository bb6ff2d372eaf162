WITH totals AS (
  SELECT year, area, SUM(occurrences) AS total FROM incident_counts
  GROUP BY year, area HAVING SUM(occurrences) IS NOT NULL
),
placed AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY total DESC) AS place FROM totals)
SELECT year, area, CAST(total AS DOUBLE) / 365 AS daily_avg
FROM placed WHERE place <= 3
ORDER BY year ASC NULLS LAST, place, area ASC NULLS LAST
