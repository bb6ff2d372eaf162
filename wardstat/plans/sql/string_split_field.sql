SELECT area, string_split(area, '_')[1] AS prefix, string_split(area, '_')[2] AS suffix
FROM (SELECT DISTINCT area FROM incident_counts)
