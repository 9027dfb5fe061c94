"""Inputs shared by the jobs: tables of a data folder and default parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import delays
from tarmac.session import materialize
from tarmac.sources.airports import parse_airport_lines
from tarmac.sources.flight_text import ingest_flights
from tarmac.sources.records import valid_flights
from tarmac.sources.tables import (
    AIRPORT_LINES,
    DELAY_REQUESTS,
    FLIGHT_LINES,
    FLIGHT_RECORDS,
    TRIP_REQUESTS,
    read_table,
    spread_over_cores,
)


def record_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flights of the landed records, every landed row counted."""
    return valid_flights(read_table(spark, data_dir, FLIGHT_RECORDS))


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight lines, spread over all cores for parsing."""
    return spread_over_cores(read_table(spark, data_dir, FLIGHT_LINES))


def line_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights ingested from the raw flight lines."""
    return ingest_flights(flight_lines(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLIGHT_RECORDS)


def airports(spark: SparkSession, data_dir: str, header: bool = False) -> DataFrame:
    """Typed airports parsed from the raw directory lines."""
    return parse_airport_lines(read_table(spark, data_dir, AIRPORT_LINES), header=header)


def delay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELAY_REQUESTS)


def trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_REQUESTS)


def resolve_origin(flights: DataFrame, origin: str | None, counted: str | None = None) -> str:
    """``origin`` itself, or the busiest origin of ``flights`` when it is None.

    For a summary of flights, ``counted`` names its column of flight counts.
    """
    if origin is not None:
        return origin
    found = delays.busiest_origin(flights, counted)
    return "" if found is None else found


def carrier_chart(flights: DataFrame, origin: str | None, carriers: Sequence[str] | None) -> DataFrame:
    """Month-by-carrier cross-tab of one origin, by default of its three busiest carriers.

    The flights are read once: their summary tells the busiest origin, its
    carriers and the delays.
    """
    if origin is not None:
        flights = delays.flights_from(flights, origin)
    summary = materialize(delays.carrier_month_summary(flights))
    origin = resolve_origin(summary, origin, "n_flights")
    if carriers is None:
        carriers = delays.top_carriers(delays.flights_from(summary, origin), 3, "n_flights")
    return delays.carrier_month_pivot(summary, origin, delays.carrier_slots(carriers))
