-- Airport map rows from the raw lines: traffic, score, band, marker, position, label flag.
WITH hdr AS (SELECT value FROM flight_lines ORDER BY line_id LIMIT 1),
body AS (
  SELECT line_id, source_file, value, string_split(value, ',') AS f
  FROM flight_lines WHERE value IS DISTINCT FROM (SELECT value FROM hdr)
),
parsed AS (
  SELECT line_id, len(f) AS n_fields,
         CASE WHEN regexp_full_match(f[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[2], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS INTEGER) END AS month,
         CASE WHEN regexp_full_match(f[3], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS INTEGER) END AS day_of_month,
         CASE WHEN regexp_full_match(f[4], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS INTEGER) END AS day_of_week,
         CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[5], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS dep_time,
         CASE WHEN regexp_full_match(f[6], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[6], '^\s+|\s+$', '', 'g') AS INTEGER) END AS crs_dep_time,
         CASE WHEN regexp_full_match(f[7], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS arr_time,
         CASE WHEN regexp_full_match(f[8], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS INTEGER) END AS crs_arr_time,
         f[9] AS carrier,
         CASE WHEN regexp_full_match(f[16], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[16], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS dep_delay,
         f[17] AS origin, f[18] AS dest,
         CASE WHEN regexp_full_match(f[19], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(f[19], '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS distance
  FROM body
),
checked AS (
  SELECT *, n_fields >= 19 AND year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
            AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
            AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND dep_delay IS NOT NULL
            AND distance IS NOT NULL AS all_ok
  FROM parsed
), flights AS (
  SELECT line_id, year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time,
         crs_arr_time, carrier, dep_delay, origin, dest, distance, dep_delay > 15 AS dep_delayed,
         CASE WHEN crs_dep_time BETWEEN 0 AND 9999 THEN CAST(crs_dep_time // 100 AS INTEGER) END AS hour
  FROM checked WHERE all_ok
), tokens AS (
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
),
geo AS (
  SELECT s.origin, a.line_no, s.n_flights, s.avg_delay, a.lat, a.lng
  FROM (SELECT origin, count(*)::BIGINT AS n_flights, avg(dep_delay)::DOUBLE AS avg_delay
        FROM flights GROUP BY origin) s
  JOIN airports a ON s.origin = a.iata
),
scored AS (
  SELECT *,
         CASE WHEN stddev_pop(avg_delay) OVER () > 0
              THEN 1 / (1 + exp(-((avg_delay - avg(avg_delay) OVER ()) / stddev_pop(avg_delay) OVER ()))) END AS delay_score,
         CASE WHEN max(n_flights) OVER () > min(n_flights) OVER ()
              THEN n_flights * 4000.0 / (max(n_flights) OVER () - min(n_flights) OVER ()) END AS marker_size
  FROM geo
)
SELECT origin, line_no, n_flights, avg_delay, lat, lng, delay_score,
       CAST(floor(delay_score * 20) AS INTEGER) AS band, marker_size,
       6370997 * radians(lng + 130) AS x,
       6370997 * (ln(tan(pi() / 4 + radians(lat) / 2)) - ln(tan(pi() / 4 + radians(22) / 2))) AS y,
       n_flights > 60000 AND origin NOT IN ('HNL') AS labeled
FROM scored
