SELECT area, CAST(SUM(occurrences) AS BIGINT) AS total
FROM incident_counts
WHERE category = 'Robbery' AND year >= 2013
GROUP BY area
ORDER BY total DESC NULLS LAST, area ASC NULLS LAST
