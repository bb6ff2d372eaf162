SELECT year, area, occurrences FROM incident_counts
