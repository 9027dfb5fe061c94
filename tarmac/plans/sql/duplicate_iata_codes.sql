-- IATA codes on two or more directory lines.
WITH tokens AS (
  SELECT line_no,
         list_transform(regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda t: CASE WHEN t = '\N' THEN NULL
                                       WHEN starts_with(t, '"') THEN replace(substr(t, 2, length(t) - 2), '""', '"')
                                       ELSE t END) AS f
  FROM airport_lines
  WHERE NOT regexp_full_match(value, '\s*')
    AND regexp_full_match(value, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
),
airports AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS airport_id,
         f[2] AS name, f[3] AS city, f[4] AS country, f[5] AS iata, f[6] AS icao,
         CASE WHEN regexp_full_match(f[7], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(f[8], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS lng,
         CASE WHEN regexp_full_match(f[9], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[9]) AS INTEGER) END AS alt,
         CASE WHEN regexp_full_match(f[10], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[10]) AS DOUBLE) END AS utc_offset,
         f[11] AS dst, f[12] AS tz
  FROM tokens WHERE len(f) >= 12
)
SELECT iata, count(*)::BIGINT AS n_lines, list_sort(list(line_no)) AS line_nos
FROM airports WHERE iata IS NOT NULL GROUP BY iata HAVING count(*) >= 2
