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
placed AS (
    SELECT area, category, year * 12 + month - 1 AS m, coalesce(sum(occurrences), 0) AS total FROM standard
    WHERE area IS NOT NULL AND category IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY area, category, year, month
),
months AS (SELECT unnest(range((SELECT min(m) FROM placed), (SELECT max(m) + 1 FROM placed))) AS m),
series AS (
    SELECT s.area, s.category, months.m, coalesce(p.total, 0)::HUGEINT AS total
    FROM (SELECT DISTINCT area, category FROM placed) s CROSS JOIN months
    LEFT JOIN placed p ON p.area = s.area AND p.category = s.category AND p.m = months.m
),
judged AS (
    SELECT *, sum(total) OVER w AS s, sum(total * total) OVER w AS q, count(*) OVER w AS n
    FROM series WINDOW w AS (PARTITION BY area, category ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
SELECT area, category, (m // 12)::INT AS year, (m % 12 + 1)::INT AS month, total::BIGINT AS total, s::DOUBLE / 12 AS expected
FROM judged WHERE n = 12 AND (12 * total - s) * (12 * total - s) > 9 * (12 * q - s * s)
