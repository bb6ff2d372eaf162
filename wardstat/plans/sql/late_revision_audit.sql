-- Per revised grain: the winning revision (latest revised_at, then largest id) against the
-- grain's total in the count table before the merge, and the days from the end of the
-- period month to the winner's and to the earliest revision's issue day.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY code, category, subcategory, year, month
               ORDER BY revised_at DESC NULLS LAST, revision_id DESC NULLS LAST
           ) AS rn
    FROM count_revisions
),
per_grain AS (
    SELECT code, category, subcategory, year, month,
           count(DISTINCT revision_id) AS revisions,
           min(revised_at) AS first_revised_at
    FROM count_revisions
    GROUP BY code, category, subcategory, year, month
),
before AS (
    SELECT code, category, subcategory, year, month,
           count(*) AS counted_rows,
           sum(occurrences) AS previous_occurrences
    FROM incident_counts
    GROUP BY code, category, subcategory, year, month
),
audit AS (
    SELECT w.code, w.category, w.subcategory, w.year, w.month, w.area,
           g.revisions,
           coalesce(b.counted_rows, 0) AS counted_rows,
           b.previous_occurrences,
           w.occurrences AS revised_occurrences,
           coalesce(w.occurrences, 0) - coalesce(b.previous_occurrences, 0) AS change,
           w.revised_at,
           CASE WHEN w.month BETWEEN 1 AND 12 AND w.year IS NOT NULL
                THEN last_day(make_date(w.year, w.month, 1)) END AS period_end,
           g.first_revised_at
    FROM ranked w
    JOIN per_grain g
      ON w.code IS NOT DISTINCT FROM g.code
     AND w.category IS NOT DISTINCT FROM g.category
     AND w.subcategory IS NOT DISTINCT FROM g.subcategory
     AND w.year IS NOT DISTINCT FROM g.year
     AND w.month IS NOT DISTINCT FROM g.month
    LEFT JOIN before b
      ON w.code = b.code AND w.category = b.category AND w.subcategory = b.subcategory
     AND w.year = b.year AND w.month = b.month
    WHERE w.rn = 1
)
SELECT code, category, subcategory, year, month, area, revisions, counted_rows,
       previous_occurrences, revised_occurrences, change, revised_at,
       date_diff('day', period_end, CAST(revised_at AS DATE)) AS days_late,
       date_diff('day', period_end, CAST(first_revised_at AS DATE)) AS first_days_late
FROM audit
