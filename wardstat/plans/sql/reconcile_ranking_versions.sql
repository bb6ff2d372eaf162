WITH ranked AS (
  SELECT area, CAST(SUM(occurrences) AS BIGINT) AS total FROM incident_counts
  WHERE category = 'Robbery' AND year >= 2013 GROUP BY area
),
all_groups AS (
  SELECT area, CAST(COALESCE(SUM(occurrences) FILTER (WHERE category = 'Robbery' AND year >= 2013), 0) AS BIGINT) AS total
  FROM incident_counts GROUP BY area
)
SELECT a.area, r.total AS ranked_total, a.total AS all_groups_total
FROM all_groups a LEFT JOIN ranked r ON a.area IS NOT DISTINCT FROM r.area
WHERE r.total IS DISTINCT FROM a.total
