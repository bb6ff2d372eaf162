WITH averages AS (SELECT year, area, CAST(SUM(occurrences) AS DOUBLE) / 365 AS avg FROM incident_counts GROUP BY year, area HAVING SUM(occurrences) IS NOT NULL),
ft1 AS (SELECT *, CAST(avg AS FLOAT) AS f FROM averages),
ft2 AS (SELECT *, list_filter([printf('%.' || p || 'e', CAST(f AS DOUBLE)) FOR p IN range(9)], lambda s: CAST(s AS FLOAT) = f)[1] AS sci FROM ft1),
ft3 AS (SELECT *, COALESCE(NULLIF(rtrim(regexp_extract(sci, '^-?([0-9])', 1) || regexp_extract(sci, '^-?[0-9]\.?([0-9]*)e', 1), '0'), ''), '0') AS dg,
               CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) AS ex FROM ft2),
ft4 AS (SELECT *, CASE WHEN f = 0 THEN '0.0' ELSE (CASE WHEN f < 0 THEN '-' ELSE '' END) || CASE
          WHEN ex BETWEEN 0 AND 6 THEN (CASE WHEN length(dg) > ex + 1 THEN dg[1:ex + 1] || '.' || dg[ex + 2:] ELSE rpad(dg, ex + 1, '0') || '.0' END)
          WHEN ex BETWEEN -3 AND -1 THEN '0.' || repeat('0', -ex - 1) || dg
          ELSE dg[1] || '.' || (CASE WHEN length(dg) > 1 THEN dg[2:] ELSE '0' END) || 'E' || CAST(ex AS VARCHAR) END END AS ftxt FROM ft3)
SELECT year, area, '(' || COALESCE(area, 'null') || ', ' || ftxt || ')' AS label FROM ft4
