SELECT * FROM incident_counts WHERE year >= 2013
