SELECT area, category, year,
       CASE WHEN category = 'Robbery' AND year >= 2013 THEN occurrences ELSE 0 END AS measure
FROM incident_counts
