-- The ten routes with the highest mean delay, ties by origin and dest.
WITH valid AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
    AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL
),
routes AS (
  SELECT origin, dest, count(*)::BIGINT AS traffic, avg(dep_delay)::DOUBLE AS avg_delay
  FROM valid GROUP BY origin, dest
)
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, traffic, avg_delay
FROM routes
ORDER BY avg_delay DESC, origin, dest
LIMIT 10
