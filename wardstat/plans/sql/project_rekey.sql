SELECT CAST(SUM(occurrences) AS BIGINT) AS total, area FROM incident_counts GROUP BY area
