-- Confusion counts of the rule 0.1 * hour - 0.001 * year > 0 on the busiest origin's flights.
WITH valid AS (
  SELECT * FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND day_of_week IS NOT NULL AND dep_time IS NOT NULL AND crs_dep_time IS NOT NULL
    AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL AND carrier IS NOT NULL
    AND dep_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL
), hub AS (
  SELECT origin FROM valid GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), rows AS (
  SELECT *, CASE WHEN crs_dep_time BETWEEN 0 AND 9999 THEN CAST(crs_dep_time // 100 AS INTEGER) END AS hour
  FROM valid WHERE origin = (SELECT origin FROM hub)
),
scored AS (
  SELECT dep_delay > 15 AS y,
         (CAST(-0.001 AS DOUBLE) * year + CAST(0.1 AS DOUBLE) * hour) > 0 AS p
  FROM rows WHERE hour IS NOT NULL
)
SELECT count(*)::BIGINT AS n,
       count(*) FILTER (WHERE y AND p)::BIGINT AS tp,
       count(*) FILTER (WHERE NOT y AND NOT p)::BIGINT AS tn,
       count(*) FILTER (WHERE NOT y AND p)::BIGINT AS fp,
       count(*) FILTER (WHERE y AND NOT p)::BIGINT AS fn,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE y = p) / count(*) END::DOUBLE AS accuracy
FROM scored
