WITH winners AS (
  SELECT code, category, subcategory, year, month, area, occurrences FROM (
    SELECT *, row_number() OVER (PARTITION BY code, category, subcategory, year, month
                                 ORDER BY revised_at DESC, revision_id DESC) AS rn
    FROM count_revisions)
  WHERE rn = 1
),
revised AS (
  SELECT c.code, c.area, c.category, c.subcategory, c.occurrences, c.year, c.month
  FROM incident_counts c
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.code = c.code AND w.category = c.category
                    AND w.subcategory = c.subcategory AND w.year = c.year AND w.month = c.month)
  UNION ALL
  SELECT code, area, category, subcategory, occurrences, year, month FROM winners
)
SELECT area, CAST(SUM(occurrences) AS BIGINT) AS total
FROM revised
WHERE category = 'Robbery' AND year >= 2013
GROUP BY area
ORDER BY total DESC NULLS LAST, area ASC NULLS LAST
