SELECT area, year, concat_ws('_', area, CAST(year AS VARCHAR)) AS label
FROM (SELECT DISTINCT area, year FROM incident_counts)
