WITH trimmed AS (
    SELECT code, trim(area, E' \t\n\r') AS area, trim(category, E' \t\n\r') AS category,
           trim(subcategory, E' \t\n\r') AS subcategory, occurrences, year, month
    FROM incident_counts
),
area_spelling AS (
    SELECT lower(area) AS folded, area AS spelling FROM trimmed WHERE area IS NOT NULL GROUP BY area
    QUALIFY row_number() OVER (PARTITION BY lower(area) ORDER BY count(*) DESC, area) = 1
),
category_spelling AS (
    SELECT lower(category) AS folded, category AS spelling FROM trimmed WHERE category IS NOT NULL GROUP BY category
    QUALIFY row_number() OVER (PARTITION BY lower(category) ORDER BY count(*) DESC, category) = 1
),
subcategory_spelling AS (
    SELECT lower(subcategory) AS folded, subcategory AS spelling FROM trimmed WHERE subcategory IS NOT NULL GROUP BY subcategory
    QUALIFY row_number() OVER (PARTITION BY lower(subcategory) ORDER BY count(*) DESC, subcategory) = 1
),
spelled AS (
    SELECT t.code, a.spelling AS area, c.spelling AS category, s.spelling AS subcategory, occurrences, year, month
    FROM trimmed t
    LEFT JOIN area_spelling a ON lower(t.area) = a.folded
    LEFT JOIN category_spelling c ON lower(t.category) = c.folded
    LEFT JOIN subcategory_spelling s ON lower(t.subcategory) = s.folded
),
usual AS (
    SELECT code, area FROM spelled WHERE area IS NOT NULL GROUP BY code, area
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, area) = 1
),
standard AS (
    SELECT s.code, coalesce(s.area, u.area) AS area, category, subcategory, occurrences, year, month
    FROM spelled s LEFT JOIN usual u ON s.code = u.code
),
totals AS (
    SELECT area, code, sum(occurrences)::BIGINT AS total FROM standard GROUP BY area, code HAVING sum(occurrences) > 0
),
ranked AS (
    SELECT *, row_number() OVER w AS pos, sum(total) OVER (w ROWS UNBOUNDED PRECEDING) AS run,
           sum(total) OVER (PARTITION BY area) AS whole
    FROM totals WINDOW w AS (PARTITION BY area ORDER BY total DESC, code)
)
SELECT area, code, pos::INT AS pos, total, run::DOUBLE / whole::DOUBLE AS share
FROM ranked WHERE 2 * (run - total) < whole
