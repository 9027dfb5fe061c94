-- Each raw line split at every comma.
SELECT line_id, string_split(value, ',') AS fields FROM flight_lines
