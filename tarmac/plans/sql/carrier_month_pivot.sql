-- Month-by-carrier cross-tab for the busiest origin and its three busiest carriers.
WITH valid AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
    AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL
), hub AS (
  SELECT origin FROM valid GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
),
top AS (
  SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) AS k
  FROM valid WHERE origin = (SELECT origin FROM hub) GROUP BY carrier
),
late AS (SELECT * FROM valid WHERE origin = (SELECT origin FROM hub) AND dep_delay > 15)
SELECT month,
       avg(dep_delay) FILTER (WHERE carrier = (SELECT carrier FROM top WHERE k = 1))::DOUBLE AS carrier_1,
       avg(dep_delay) FILTER (WHERE carrier = (SELECT carrier FROM top WHERE k = 2))::DOUBLE AS carrier_2,
       avg(dep_delay) FILTER (WHERE carrier = (SELECT carrier FROM top WHERE k = 3))::DOUBLE AS carrier_3
FROM late GROUP BY month
