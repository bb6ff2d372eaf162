SELECT year, pos, area FROM (SELECT year, area, total, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT year, area, CAST(SUM(occurrences) AS BIGINT) AS total FROM incident_counts GROUP BY year, area))
ORDER BY year ASC NULLS LAST, pos, area ASC NULLS LAST
