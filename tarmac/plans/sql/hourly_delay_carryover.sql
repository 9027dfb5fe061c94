-- Per origin: change and correlation of mean delay between consecutive hours of a day.
WITH valid AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
    AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL
)
, hours AS (
  SELECT origin, year, month, day_of_month, crs_dep_time // 100 AS hour, avg(dep_delay) AS delay
  FROM valid WHERE crs_dep_time BETWEEN 0 AND 9999
  GROUP BY ALL
), pairs AS (
  SELECT a.origin, a.delay AS earlier, b.delay AS later
  FROM hours a JOIN hours b ON a.origin = b.origin AND a.year = b.year AND a.month = b.month
                           AND a.day_of_month = b.day_of_month AND b.hour = a.hour + 1
)
SELECT origin, count(*)::BIGINT AS n_pairs, avg(later - earlier) AS avg_change,
       CASE WHEN min(earlier) < max(earlier) AND min(later) < max(later) THEN corr(earlier, later) END
         AS correlation
FROM pairs GROUP BY origin
