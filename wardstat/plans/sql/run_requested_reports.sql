WITH req AS (
  SELECT * FROM report_requests
  WHERE (report IN ('ranked_totals', 'ranked_totals_all_groups') AND category IS NOT NULL AND min_year IS NOT NULL)
     OR (report IN ('top_daily_average', 'top_daily_average_report') AND k >= 1 AND days >= 1)
),
ranked AS (
  SELECT r.request_id, c.area, CAST(SUM(c.occurrences) AS BIGINT) AS total
  FROM req r JOIN incident_counts c ON c.category = r.category AND c.year >= r.min_year
  WHERE r.report = 'ranked_totals'
  GROUP BY r.request_id, c.area
),
all_groups AS (
  SELECT r.request_id, c.area,
         CAST(COALESCE(SUM(c.occurrences) FILTER (WHERE c.category = r.category AND c.year >= r.min_year), 0) AS BIGINT) AS total
  FROM req r CROSS JOIN incident_counts c
  WHERE r.report = 'ranked_totals_all_groups'
  GROUP BY r.request_id, c.area
),
ranking_rows AS (
  SELECT request_id,
         CAST(row_number() OVER (PARTITION BY request_id ORDER BY total DESC NULLS LAST, area ASC NULLS LAST) AS INTEGER) AS pos,
         CAST(NULL AS INTEGER) AS year, area, total, CAST(NULL AS DOUBLE) AS daily_avg, CAST(NULL AS VARCHAR) AS leaders
  FROM (SELECT * FROM ranked UNION ALL SELECT * FROM all_groups)
),
totals AS (
  SELECT year, area, SUM(occurrences) AS total FROM incident_counts
  GROUP BY year, area HAVING SUM(occurrences) IS NOT NULL
),
placed AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY total DESC) AS place,
         row_number() OVER (PARTITION BY year ORDER BY total DESC, area ASC NULLS LAST) AS slot
  FROM totals
),
top_rows AS (
  SELECT r.request_id,
         CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY p.year ASC NULLS LAST, p.place, p.area ASC NULLS LAST) AS INTEGER) AS pos,
         p.year, p.area, CAST(NULL AS BIGINT) AS total, CAST(p.total AS DOUBLE) / r.days AS daily_avg, CAST(NULL AS VARCHAR) AS leaders
  FROM req r JOIN placed p ON p.place <= r.k
  WHERE r.report = 'top_daily_average'
),
kept AS (
  SELECT r.request_id, p.year, p.area, p.slot, CAST(p.total AS DOUBLE) / r.days AS avg
  FROM req r JOIN placed p ON p.slot <= r.k
  WHERE r.report = 'top_daily_average_report'
),
ft1 AS (SELECT *, CAST(avg AS FLOAT) AS f FROM kept),
ft2 AS (SELECT *, list_filter([printf('%.' || p || 'e', CAST(f AS DOUBLE)) FOR p IN range(9)], lambda s: CAST(s AS FLOAT) = f)[1] AS sci FROM ft1),
ft3 AS (SELECT *, COALESCE(NULLIF(rtrim(regexp_extract(sci, '^-?([0-9])', 1) || regexp_extract(sci, '^-?[0-9]\.?([0-9]*)e', 1), '0'), ''), '0') AS dg,
               CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) AS ex FROM ft2),
ft4 AS (SELECT *, CASE WHEN f = 0 THEN '0.0' ELSE (CASE WHEN f < 0 THEN '-' ELSE '' END) || CASE
          WHEN ex BETWEEN 0 AND 6 THEN (CASE WHEN length(dg) > ex + 1 THEN dg[1:ex + 1] || '.' || dg[ex + 2:] ELSE rpad(dg, ex + 1, '0') || '.0' END)
          WHEN ex BETWEEN -3 AND -1 THEN '0.' || repeat('0', -ex - 1) || dg
          ELSE dg[1] || '.' || (CASE WHEN length(dg) > 1 THEN dg[2:] ELSE '0' END) || 'E' || CAST(ex AS VARCHAR) END END AS ftxt FROM ft3),
report_rows AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY year ASC NULLS LAST) AS INTEGER) AS pos,
         year, CAST(NULL AS VARCHAR) AS area, CAST(NULL AS BIGINT) AS total, CAST(NULL AS DOUBLE) AS daily_avg, leaders
  FROM (SELECT request_id, year, string_agg('(' || COALESCE(area, 'null') || ', ' || ftxt || ')', ' ' ORDER BY slot) AS leaders
        FROM ft4 GROUP BY request_id, year)
)
SELECT * FROM ranking_rows
UNION ALL SELECT * FROM top_rows
UNION ALL SELECT * FROM report_rows
ORDER BY request_id, pos
