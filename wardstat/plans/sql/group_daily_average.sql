SELECT year, area, CAST(SUM(occurrences) AS DOUBLE) / 365 AS daily_avg FROM incident_counts GROUP BY year, area
