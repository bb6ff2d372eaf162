WITH strict_lines AS (
  SELECT file_name, line_no, line, len(fields) = 0 AS blank, len(fields) AS n,
         fields[2] AS area, fields[3] AS category,
         CASE WHEN regexp_full_match(trim(fields[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[5]) AS BIGINT) END AS occurrences,
         CASE WHEN regexp_full_match(trim(fields[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(fields[6]) AS INTEGER) END AS year
  FROM (SELECT *, CASE WHEN regexp_replace(cleaned, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(regexp_replace(cleaned, ',+$', ''), ',') END AS fields
        FROM (SELECT *, regexp_replace(line, '\r$', '') AS cleaned FROM incident_lines))
),
checked AS (
  SELECT *, CASE WHEN blank THEN 'blank' WHEN n < 6 THEN 'too_few_fields'
                 WHEN occurrences IS NULL THEN 'bad_occurrences' WHEN year IS NULL THEN 'bad_year' END AS reason
  FROM strict_lines
)
SELECT CAST(COALESCE(SUM(occurrences) FILTER (WHERE category = 'Robbery' AND year >= 2013), 0) AS BIGINT) AS total, area
FROM checked WHERE reason IS NULL GROUP BY area
ORDER BY total DESC, area ASC NULLS LAST
