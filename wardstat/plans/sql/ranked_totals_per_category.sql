SELECT category, area, total, CAST(rank() OVER (PARTITION BY category ORDER BY total DESC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT category, area, CAST(SUM(occurrences) AS BIGINT) AS total FROM incident_counts WHERE year >= 2013 GROUP BY category, area)
ORDER BY category ASC NULLS LAST, pos, area ASC NULLS LAST
