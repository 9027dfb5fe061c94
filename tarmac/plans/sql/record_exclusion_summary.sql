-- Landed rows per origin: all, valid, and those left out as cancelled, diverted or incomplete.
WITH marked AS (
  SELECT origin,
         year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
           AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
           AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
           AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
           AND distance IS NOT NULL AS valid,
         cancelled = 1 AS c, diverted = 1 AND NOT (cancelled = 1) AS d
  FROM flight_records
)
SELECT origin, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE valid)::BIGINT AS n_valid,
       count(*) FILTER (WHERE NOT valid AND c)::BIGINT AS n_cancelled,
       count(*) FILTER (WHERE NOT valid AND d)::BIGINT AS n_diverted,
       count(*) FILTER (WHERE NOT valid AND NOT c AND NOT d)::BIGINT AS n_incomplete
FROM marked GROUP BY origin
