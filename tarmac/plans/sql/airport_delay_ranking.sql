-- The ten joined airport rows with the highest mean delay, with their scores.
WITH valid AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
    AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL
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
), origin_stats AS (
  SELECT origin, count(*)::BIGINT AS n_flights, avg(dep_delay)::DOUBLE AS avg_delay
  FROM valid GROUP BY origin
),
geo AS (
  SELECT s.origin, s.n_flights, s.avg_delay, a.line_no, a.airport_id, a.name, a.city, a.country,
         a.lat, a.lng, a.alt, a.utc_offset, a.dst, a.tz
  FROM origin_stats s JOIN airports a ON s.origin = a.iata
), scored AS (
  SELECT *, CASE WHEN stddev_pop(avg_delay) OVER () > 0
                 THEN 1 / (1 + exp(-((avg_delay - avg(avg_delay) OVER ()) / stddev_pop(avg_delay) OVER ()))) END AS delay_score
  FROM geo
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, origin, line_no) AS INTEGER) AS rank,
       origin, line_no, n_flights, avg_delay, delay_score
FROM scored ORDER BY avg_delay DESC, origin, line_no LIMIT 10
