SELECT * FROM incident_counts WHERE occurrences <= 3
