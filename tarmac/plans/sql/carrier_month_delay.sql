-- Mean late-departure delay of the busiest origin per carrier and month.
WITH valid AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
    AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL
), hub AS (
  SELECT origin FROM valid GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
)
SELECT carrier, month, avg(dep_delay)::DOUBLE AS avg_delay
FROM valid WHERE origin = (SELECT origin FROM hub) AND dep_delay > 15
GROUP BY carrier, month
