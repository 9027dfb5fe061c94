-- Month-by-carrier chart of the busiest origin's late departures, from the raw lines.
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
),
hub AS (SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
top AS (
  SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) AS k
  FROM flights WHERE origin = (SELECT origin FROM hub) GROUP BY carrier
),
late AS (SELECT * FROM flights WHERE origin = (SELECT origin FROM hub) AND dep_delay > 15)
SELECT month,
       avg(dep_delay) FILTER (WHERE carrier = (SELECT carrier FROM top WHERE k = 1))::DOUBLE AS carrier_1,
       avg(dep_delay) FILTER (WHERE carrier = (SELECT carrier FROM top WHERE k = 2))::DOUBLE AS carrier_2,
       avg(dep_delay) FILTER (WHERE carrier = (SELECT carrier FROM top WHERE k = 3))::DOUBLE AS carrier_3
FROM late GROUP BY month
