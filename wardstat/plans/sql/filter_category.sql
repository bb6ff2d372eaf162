SELECT * FROM incident_counts WHERE category = 'Robbery' AND year >= 2013
