SELECT CAST(COALESCE(SUM(occurrences) FILTER (WHERE category = 'Robbery' AND year >= 2013), 0) AS BIGINT) AS total, area
FROM incident_counts
GROUP BY area
ORDER BY total DESC, area ASC NULLS LAST
