SELECT area, year, CAST(occurrences AS DOUBLE) / 365 AS per_day FROM incident_counts
