-- Model feature lists of the busiest origin's flights with a known hour.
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
), known AS (SELECT * FROM rows WHERE hour IS NOT NULL),
d AS (
  SELECT dest, CAST(row_number() OVER (ORDER BY count(*) DESC, dest) - 1 AS INTEGER) AS dest_index
  FROM known GROUP BY dest
),
k AS (SELECT count(*) AS k FROM d),
feat AS (
  SELECT r.*, list_concat([r.year, r.month, r.day_of_month, r.day_of_week, r.hour, r.distance]::DOUBLE[],
                          list_transform(range((SELECT k FROM k)), lambda i: CASE WHEN i = d.dest_index THEN 1.0 ELSE 0.0 END)::DOUBLE[]) AS features
  FROM known r JOIN d USING (dest)
)
SELECT record_id, features FROM feat
