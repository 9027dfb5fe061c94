-- Monthly punctuality per origin over the latest version of each flight.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY year, month, day_of_month, carrier, flight_num, origin,
                                              dest, crs_dep_time
                                 ORDER BY loaded_at DESC, record_id DESC) AS rn
    FROM flight_records
  ) WHERE rn = 1
)
SELECT origin, year, month, count(*)::BIGINT AS n_flights,
       count(*) FILTER (cancelled = 1)::BIGINT AS n_cancelled, count(*) FILTER (diverted = 1)::BIGINT AS n_diverted,
       count(dep_delay)::BIGINT AS n_departed, count(*) FILTER (dep_delay > 15)::BIGINT AS n_delayed,
       CASE WHEN count(dep_delay) > 0
            THEN 100.0::DOUBLE * (count(dep_delay) - count(*) FILTER (dep_delay > 15)) / count(dep_delay) END AS punctual_pct,
       avg(dep_delay) AS avg_delay,
       coalesce(sum(carrier_delay), 0)::BIGINT AS carrier_minutes,
       coalesce(sum(weather_delay), 0)::BIGINT AS weather_minutes,
       coalesce(sum(nas_delay), 0)::BIGINT AS nas_minutes,
       coalesce(sum(security_delay), 0)::BIGINT AS security_minutes,
       coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes
FROM latest GROUP BY origin, year, month
