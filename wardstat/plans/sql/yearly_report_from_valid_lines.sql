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
),
totals AS (
  SELECT year, area, SUM(occurrences) AS total FROM (SELECT * FROM checked WHERE reason IS NULL)
  GROUP BY year, area HAVING SUM(occurrences) IS NOT NULL
),
slots AS (
  SELECT *, CAST(total AS DOUBLE) / 365 AS avg,
         row_number() OVER (PARTITION BY year ORDER BY total DESC, area ASC NULLS LAST) AS slot
  FROM totals
),
kept AS (SELECT * FROM slots WHERE slot <= 3),
ft1 AS (SELECT *, CAST(avg AS FLOAT) AS f FROM kept),
ft2 AS (SELECT *, list_filter([printf('%.' || p || 'e', CAST(f AS DOUBLE)) FOR p IN range(9)], lambda s: CAST(s AS FLOAT) = f)[1] AS sci FROM ft1),
ft3 AS (SELECT *, COALESCE(NULLIF(rtrim(regexp_extract(sci, '^-?([0-9])', 1) || regexp_extract(sci, '^-?[0-9]\.?([0-9]*)e', 1), '0'), ''), '0') AS dg,
               CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) AS ex FROM ft2),
ft4 AS (SELECT *, CASE WHEN f = 0 THEN '0.0' ELSE (CASE WHEN f < 0 THEN '-' ELSE '' END) || CASE
          WHEN ex BETWEEN 0 AND 6 THEN (CASE WHEN length(dg) > ex + 1 THEN dg[1:ex + 1] || '.' || dg[ex + 2:] ELSE rpad(dg, ex + 1, '0') || '.0' END)
          WHEN ex BETWEEN -3 AND -1 THEN '0.' || repeat('0', -ex - 1) || dg
          ELSE dg[1] || '.' || (CASE WHEN length(dg) > 1 THEN dg[2:] ELSE '0' END) || 'E' || CAST(ex AS VARCHAR) END END AS ftxt FROM ft3)
SELECT year, string_agg('(' || COALESCE(area, 'null') || ', ' || ftxt || ')', ' ' ORDER BY slot) AS leaders
FROM ft4 GROUP BY year ORDER BY year ASC NULLS LAST
