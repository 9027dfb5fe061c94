-- Line, header and record counts, header fields and the first record of the raw lines.
WITH hdr AS (SELECT value FROM flight_lines ORDER BY line_id LIMIT 1),
rec AS (SELECT value FROM flight_lines ORDER BY line_id LIMIT 1 OFFSET 1),
counts AS (
  SELECT count(*)::BIGINT AS n_lines,
         count(*) FILTER (WHERE value = (SELECT value FROM hdr))::BIGINT AS n_header_lines
  FROM flight_lines
)
SELECT n_lines, n_header_lines, n_lines - n_header_lines AS n_records,
       string_split((SELECT value FROM hdr), ',') AS header_fields,
       string_split((SELECT value FROM rec), ',') AS first_record,
       CAST(len(string_split((SELECT value FROM rec), ',')) AS INTEGER) AS first_record_fields
FROM counts
