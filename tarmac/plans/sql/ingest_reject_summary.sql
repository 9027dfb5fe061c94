-- Raw lines and source files per ingest reason.
WITH hdr AS (SELECT value FROM flight_lines ORDER BY line_id LIMIT 1),
split AS (SELECT source_file, value, string_split(value, ',') AS f FROM flight_lines),
reasons AS (
  SELECT source_file,
         CASE WHEN value IS NOT DISTINCT FROM (SELECT value FROM hdr) THEN 'header'
              WHEN len(f) < 19 THEN 'short'
              WHEN (CASE WHEN regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[2], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[3], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL
                OR (CASE WHEN regexp_full_match(f[4], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[6], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[8], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NULL THEN 'bad_strict'
              WHEN (CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[7], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(f[16], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[16], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL
                OR (CASE WHEN regexp_full_match(f[19], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[19], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END) IS NULL THEN 'bad_decimal'
              ELSE 'kept' END AS reason
  FROM split
)
SELECT reason, count(*)::BIGINT AS n_lines, count(DISTINCT source_file)::BIGINT AS n_files
FROM reasons GROUP BY reason
