"""Ingest of the raw flight and airport files of a data folder.

``ingest_flight_file`` is the production job: it parses the raw on-time lines
and writes the typed flights as a Parquet table that later analyses read
instead of the text. The other jobs expose its steps one at a time, so that
losses from malformed lines stay visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import delays
from tarmac.plans.common import airports, carrier_chart, flight_lines, line_flights, resolve_origin
from tarmac.session import fresh_path
from tarmac.sources import flight_text
from tarmac.sources.tables import write_table


def ingest_flight_file(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Parse the raw flight lines and write the typed flights as a table.

    The table goes to ``out_path``, or to a new folder under the shared
    checkpoint folder; the returned DataFrame reads the written files.
    """
    flights = flight_text.ingest_flights(flight_lines(spark, data_dir))
    path = out_path or fresh_path(spark, "ingested_flights")
    return write_table(flights.select(*flight_text.INGESTED_COLUMNS), path, mode=mode)


def profile_flight_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, header and record counts, header fields and the first record."""
    return flight_text.profile_lines(flight_lines(spark, data_dir))


def split_flight_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's comma-separated fields."""
    return flight_text.split_fields(flight_lines(spark, data_dir)).select("line_id", "fields")


def drop_flight_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines without any header line."""
    return flight_text.drop_header(flight_lines(spark, data_dir))


def parse_flight_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen typed fields of every non-header line, with a validity flag."""
    return flight_text.parse_flight_fields(flight_lines(spark, data_dir))


def drop_malformed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights of the lines that parse completely."""
    return flight_text.drop_malformed(flight_text.parse_flight_fields(flight_lines(spark, data_dir)))


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines and source files per reason ingest kept or dropped them."""
    return flight_text.reject_summary(flight_lines(spark, data_dir))


def read_airport_file(spark: SparkSession, data_dir: str, header: bool = False) -> DataFrame:
    """Typed airports from the raw directory lines."""
    return airports(spark, data_dir, header=header)


def carrier_month_chart(spark: SparkSession, data_dir: str, origin: str | None = None,
                        carriers: Sequence[str] | None = None) -> DataFrame:
    """Mean late-departure delay per month for three carriers, from the raw lines."""
    return carrier_chart(line_flights(spark, data_dir), origin, carriers)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Weekday-by-hour matrix of mean late-departure delay, from the raw lines."""
    flights = line_flights(spark, data_dir)
    return delays.weekday_hour_matrix(flights, resolve_origin(flights, origin))
