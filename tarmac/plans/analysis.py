"""Delay analyses over the landed flight records of a data folder.

Each job takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame. Jobs
about one airport take ``origin``; when it is None they use the busiest origin
of the valid flights (the analysis was written for a major hub).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import is_delayed, scheduled_hour
from tarmac.operators import connections, delays, geo, routes, versions
from tarmac.operators.sql import ROUTE_MONTH_SQL, run_sql, sql_view
from tarmac.operators.versions import latest_versions
from tarmac.plans.common import (
    airports,
    carrier_chart,
    record_flights,
    records,
    resolve_origin,
    trip_requests,
)
from tarmac.session import fresh_path
from tarmac.sources.records import FLIGHT_KEY
from tarmac.sources.tables import FLEET_RECORDS, read_table, write_table

_FLIGHT_FIELDS = ["record_id", "year", "month", "day_of_month", "day_of_week", "dep_time",
                  "crs_dep_time", "arr_time", "crs_arr_time", "carrier", "dep_delay",
                  "origin", "dest", "distance"]
# What tells the versions of a flight apart.
_VERSION = ["loaded_at", "record_id"]
# A year, a summer and a holiday week.
PERIODS = ((date(2007, 1, 1), date(2007, 12, 31)), (date(2007, 6, 15), date(2007, 8, 20)),
           (date(2007, 11, 21), date(2007, 11, 25)))


def origin_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and mean departure delay per origin airport."""
    return delays.origin_delay_stats(record_flights(spark, data_dir))


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean distance and mean departure delay per directed route."""
    return delays.route_delay_stats(record_flights(spark, data_dir))


def route_delay_by_month(spark: SparkSession, data_dir: str, view: str = "valid_flights") -> DataFrame:
    """Flights and mean departure delay per directed route and month.

    The valid flights stay available to ad hoc SQL as the view ``view``.
    """
    sql_view(record_flights(spark, data_dir), view)
    return run_sql(spark, ROUTE_MONTH_SQL, view)


def route_distance_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-mile typical distance of every route, for what-if requests."""
    return delays.route_distance(delays.route_delay_stats(record_flights(spark, data_dir)))


def top_delayed_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` routes with the highest mean departure delay."""
    return delays.top_delayed_routes(delays.route_delay_stats(record_flights(spark, data_dir)), n)


def flight_row_counts(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """The sizes the analysis checks, as one row.

    Valid flights, those from ``origin``, distinct origins, and origin rows
    left after matching the airport directory (an origin counts once per
    directory line with its code). All four come from one aggregate over the
    per-origin summary, so the flights are scanned once.
    """
    flights = record_flights(spark, data_dir)
    origin = resolve_origin(flights, origin)
    per_origin = delays.origin_delay_stats(flights)
    lines = geo.directory_lines_per_code(airports(spark, data_dir))
    joined = per_origin.join(lines, per_origin["origin"] == lines["iata"], "left")
    return joined.agg(
        F.coalesce(F.sum("n_flights"), F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce(F.sum(F.when(F.col("origin") == F.lit(origin), F.col("n_flights"))),
                   F.lit(0)).cast("bigint").alias("n_from_origin"),
        F.count(F.lit(1)).alias("n_origins"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_origin_rows_matched"))


def flights_from_origin(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """All valid flights leaving ``origin``, repeats included."""
    flights = record_flights(spark, data_dir)
    return delays.flights_from(flights, resolve_origin(flights, origin)).select(*_FLIGHT_FIELDS)


def delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid flights that left more than 15 minutes late."""
    return (delays.delayed_only(record_flights(spark, data_dir))
            .select("record_id", "origin", "dest", "carrier", "month", "day_of_week",
                    "dep_delay"))


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid flight's delay and whether it left more than 15 minutes late."""
    return record_flights(spark, data_dir).select(
        "record_id", "dep_delay", is_delayed("dep_delay").alias("dep_delayed"))


def scheduled_hour_of_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid flight's scheduled departure time and hour."""
    return record_flights(spark, data_dir).select(
        "record_id", "crs_dep_time", scheduled_hour("crs_dep_time").alias("hour"))


def origin_destinations(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Distinct destinations served from ``origin``."""
    flights = record_flights(spark, data_dir)
    return delays.destinations(flights, resolve_origin(flights, origin))


def carrier_month_delay(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Mean late-departure delay from ``origin`` per carrier and month."""
    flights = record_flights(spark, data_dir)
    return delays.carrier_month_delay(flights, resolve_origin(flights, origin))


def weekday_hour_delay(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Mean late-departure delay from ``origin`` per weekday and scheduled hour."""
    flights = record_flights(spark, data_dir)
    return delays.weekday_hour_delay(flights, resolve_origin(flights, origin))


def carrier_month_pivot(spark: SparkSession, data_dir: str, origin: str | None = None,
                        carriers: Sequence[str] | None = None) -> DataFrame:
    """Month-by-carrier cross-tab of ``origin``'s mean late-departure delay.

    ``carriers`` defaults to the origin's three busiest carriers.
    """
    return carrier_chart(record_flights(spark, data_dir), origin, carriers)


def weekday_hour_matrix(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Weekday-by-hour matrix of ``origin``'s mean late-departure delay."""
    flights = record_flights(spark, data_dir)
    return delays.weekday_hour_matrix(flights, resolve_origin(flights, origin))


def carrier_month_delay_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departures and mean delay per origin, carrier and month."""
    return delays.carrier_month_delay_all_origins(record_flights(spark, data_dir))


def weekday_hour_delay_all_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departures and mean delay per origin, weekday and scheduled hour."""
    return delays.weekday_hour_delay_all_origins(record_flights(spark, data_dir))


def hourly_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether delays pile up through the day: how far an hour's delay carries into the next."""
    return delays.hourly_carryover(record_flights(spark, data_dir))


def airport_punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly punctuality of every origin, each flight counted once in its latest version."""
    needed = records(spark, data_dir).select(*FLIGHT_KEY, *_VERSION, "cancelled", "diverted", "dep_delay",
                                             *delays.CAUSES)
    return delays.punctuality_report(latest_versions(needed))


def missed_connections(spark: SparkSession, data_dir: str, min_change: int = 20) -> DataFrame:
    """Inbound routes whose passengers miss their onward flights, each flight in its latest version."""
    needed = records(spark, data_dir).select(*FLIGHT_KEY, *_VERSION, "crs_arr_time", "dep_delay", "arr_delay")
    return connections.missed_connections(latest_versions(needed), min_change)


def aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every late departure with the delay its aircraft brought along, and where that delay began."""
    return connections.delay_chains(read_table(spark, data_dir, FLEET_RECORDS))


def connecting_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quickest way with changes for trip requests without a direct flight."""
    return connections.trips_with_changes(trip_requests(spark, data_dir), read_table(spark, data_dir, FLEET_RECORDS))


def delay_report_as_of(spark: SparkSession, data_dir: str, dates: Sequence[date] | None = None) -> DataFrame:
    """The monthly delay report per airport as it stood at the start of each date.

    By default these are the first days of the months from February 2007 to December 2008.
    """
    months = [date(2007 + m // 12, m % 12 + 1, 1) for m in range(1, 24)]
    return versions.delay_report_as_of(records(spark, data_dir), dates or months)


def period_delay_quantiles(spark: SparkSession, data_dir: str, periods: Sequence[tuple[date, date]] = PERIODS,
                           out_path: str | None = None) -> DataFrame:
    """Delay quantiles of any periods, answered from one stored summary per origin and date.

    The summaries are written to ``out_path``; ``delays.period_quantiles`` answers
    further periods from there.
    """
    stored = write_table(delays.daily_delay_sketches(record_flights(spark, data_dir)),
                         out_path or fresh_path(spark, "daily_delays"))
    return delays.period_quantiles(stored, periods)


def route_delay_shifts(spark: SparkSession, data_dir: str, min_days: int = 10, strictness: float = 4.0) -> DataFrame:
    """When each route's punctuality changed level, and from what to what."""
    return routes.route_delay_shifts(record_flights(spark, data_dir), min_days, strictness)


def fair_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes ranked by the delay to expect, so that small ones don't lead by chance."""
    return routes.fair_route_ranking(record_flights(spark, data_dir))


def record_exclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per origin, split into valid, cancelled, diverted and incomplete."""
    return delays.exclusion_summary(records(spark, data_dir))


def approx_delay_quantiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per origin."""
    return delays.delay_quantiles(record_flights(spark, data_dir))


def approx_destination_count_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct destinations per origin."""
    return delays.destination_count_estimate(record_flights(spark, data_dir))
