SELECT file_name, line_no, field,
       CASE WHEN regexp_full_match(trim(field), '[+-]?[0-9]+') THEN TRY_CAST(trim(field) AS INTEGER) END AS as_int,
       CASE WHEN regexp_full_match(trim(field), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(field) AS FLOAT) END AS as_float
FROM (SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS fields FROM incident_lines)
CROSS JOIN LATERAL (SELECT fields[5] AS field)
WHERE len(fields) >= 5
