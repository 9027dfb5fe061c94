-- Latest version of each flight: latest loaded_at, ties by larger record_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day_of_month, carrier, flight_num, origin,
                                            dest, crs_dep_time
                               ORDER BY loaded_at DESC, record_id DESC) AS rn
  FROM flight_records
) WHERE rn = 1
