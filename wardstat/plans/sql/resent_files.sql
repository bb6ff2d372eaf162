WITH files AS (
  SELECT file_name, count(*) AS lines, max(file_modified) AS arrived FROM incident_lines GROUP BY file_name
),
earlier AS (
  SELECT a.file_name, b.file_name AS original_file, a.lines, a.arrived, b.arrived AS original_arrived
  FROM files a JOIN files b
    ON a.lines = b.lines AND (b.arrived < a.arrived OR (b.arrived = a.arrived AND b.file_name < a.file_name))
),
matched AS (
  SELECT e.file_name, e.original_file, count(*) AS n
  FROM earlier e
  JOIN incident_lines x ON x.file_name = e.file_name
  JOIN incident_lines y ON y.file_name = e.original_file AND y.line_no = x.line_no AND y.line = x.line
  GROUP BY e.file_name, e.original_file
),
identical AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.file_name ORDER BY e.original_arrived, e.original_file) AS pick
  FROM earlier e JOIN matched m ON m.file_name = e.file_name AND m.original_file = e.original_file
  WHERE m.n = e.lines
)
SELECT file_name, original_file, lines,
       CAST(date_diff('day', CAST(original_arrived AS DATE), CAST(arrived AS DATE)) AS INTEGER) AS days_later
FROM identical WHERE pick = 1
ORDER BY file_name
