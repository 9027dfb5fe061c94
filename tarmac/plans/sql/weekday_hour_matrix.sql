-- Weekday-by-hour matrix of the busiest origin's mean late-departure delay.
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
late AS (
  SELECT day_of_week, dep_delay,
         CASE WHEN crs_dep_time BETWEEN 0 AND 9999 THEN crs_dep_time // 100 END AS hour
  FROM valid WHERE origin = (SELECT origin FROM hub) AND dep_delay > 15
)
SELECT day_of_week,
       avg(dep_delay) FILTER (WHERE hour = 0)::DOUBLE AS h00,
       avg(dep_delay) FILTER (WHERE hour = 1)::DOUBLE AS h01,
       avg(dep_delay) FILTER (WHERE hour = 2)::DOUBLE AS h02,
       avg(dep_delay) FILTER (WHERE hour = 3)::DOUBLE AS h03,
       avg(dep_delay) FILTER (WHERE hour = 4)::DOUBLE AS h04,
       avg(dep_delay) FILTER (WHERE hour = 5)::DOUBLE AS h05,
       avg(dep_delay) FILTER (WHERE hour = 6)::DOUBLE AS h06,
       avg(dep_delay) FILTER (WHERE hour = 7)::DOUBLE AS h07,
       avg(dep_delay) FILTER (WHERE hour = 8)::DOUBLE AS h08,
       avg(dep_delay) FILTER (WHERE hour = 9)::DOUBLE AS h09,
       avg(dep_delay) FILTER (WHERE hour = 10)::DOUBLE AS h10,
       avg(dep_delay) FILTER (WHERE hour = 11)::DOUBLE AS h11,
       avg(dep_delay) FILTER (WHERE hour = 12)::DOUBLE AS h12,
       avg(dep_delay) FILTER (WHERE hour = 13)::DOUBLE AS h13,
       avg(dep_delay) FILTER (WHERE hour = 14)::DOUBLE AS h14,
       avg(dep_delay) FILTER (WHERE hour = 15)::DOUBLE AS h15,
       avg(dep_delay) FILTER (WHERE hour = 16)::DOUBLE AS h16,
       avg(dep_delay) FILTER (WHERE hour = 17)::DOUBLE AS h17,
       avg(dep_delay) FILTER (WHERE hour = 18)::DOUBLE AS h18,
       avg(dep_delay) FILTER (WHERE hour = 19)::DOUBLE AS h19,
       avg(dep_delay) FILTER (WHERE hour = 20)::DOUBLE AS h20,
       avg(dep_delay) FILTER (WHERE hour = 21)::DOUBLE AS h21,
       avg(dep_delay) FILTER (WHERE hour = 22)::DOUBLE AS h22,
       avg(dep_delay) FILTER (WHERE hour = 23)::DOUBLE AS h23,
       avg(dep_delay) FILTER (WHERE hour = 24)::DOUBLE AS h24
FROM late GROUP BY day_of_week
