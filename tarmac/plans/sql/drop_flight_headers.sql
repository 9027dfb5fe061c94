-- Raw lines other than exact copies of the first line.
WITH hdr AS (SELECT value FROM flight_lines ORDER BY line_id LIMIT 1)
SELECT line_id, source_file, value FROM flight_lines
WHERE value IS DISTINCT FROM (SELECT value FROM hdr)
