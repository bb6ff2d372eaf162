SELECT area, CAST(SUM(occurrences) AS BIGINT) AS total FROM incident_counts GROUP BY area
