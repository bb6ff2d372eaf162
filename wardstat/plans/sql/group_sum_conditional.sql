SELECT area, CAST(COALESCE(SUM(occurrences) FILTER (WHERE category = 'Robbery' AND year >= 2013), 0) AS BIGINT) AS total
FROM incident_counts
GROUP BY area
