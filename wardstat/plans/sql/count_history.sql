WITH versions AS (
    SELECT code, category, subcategory, year, month, sum(occurrences)::BIGINT AS occurrences,
           NULL::TIMESTAMP AS valid_from, 0 AS revised
    FROM incident_counts GROUP BY ALL
    UNION ALL
    SELECT code, category, subcategory, year, month, occurrences, revised_at, 1
    FROM (SELECT DISTINCT code, category, subcategory, year, month, occurrences, revised_at, revision_id FROM count_revisions)
    QUALIFY row_number() OVER (
        PARTITION BY code, category, subcategory, year, month, revised_at ORDER BY revision_id DESC) = 1
)
SELECT code, category, subcategory, year, month,
       (row_number() OVER w - 1 + min(revised) OVER (PARTITION BY code, category, subcategory, year, month))::INT AS version,
       occurrences, valid_from, lead(valid_from) OVER w AS valid_to
FROM versions
WINDOW w AS (PARTITION BY code, category, subcategory, year, month ORDER BY revised, valid_from)
