"""End-to-end jobs over raw files: on-time text files and an airport directory file.

These take file paths (a file, a folder or a glob of plain or compressed
monthly files, and the directory file) instead of a folder of Parquet tables,
and run the same operators as the table-based jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delays, geo
from tarmac.operators import model as m
from tarmac.plans.common import carrier_chart, resolve_origin
from tarmac.plans.model import training_copy
from tarmac.session import fresh_path, materialize
from tarmac.sources.airports import read_airport_file
from tarmac.sources.flight_text import archive_header, ingest_flights, scan_lines
from tarmac.sources.tables import spread_over_cores, write_table


def flights_from_files(spark: SparkSession, flight_files: str) -> DataFrame:
    """Typed flights with label and hour from raw on-time text files.

    The header is the first line of the first file by name.
    """
    return ingest_flights(spread_over_cores(scan_lines(spark, flight_files)), archive_header(spark, flight_files))


def load_flight_archive(spark: SparkSession, flight_files: str, out_path: str | None = None) -> DataFrame:
    """Write the flights of a folder of monthly files, compressed or not, as one table.

    The table goes to ``out_path``, or to a new folder under the shared
    checkpoint folder. Repeated lines stay; header and malformed lines are dropped.
    """
    flights = flights_from_files(spark, flight_files).drop("line_id")
    return write_table(flights, out_path or fresh_path(spark, "flight_archive"))


def airport_map_from_files(spark: SparkSession, flight_files: str, airport_file: str,
                           min_flights: int = geo.LABEL_MIN_FLIGHTS,
                           exclude: Sequence[str] = geo.LABEL_EXCLUDE) -> DataFrame:
    """The airport delay map from raw files."""
    flights = flights_from_files(spark, flight_files)
    rows = geo.airport_geo(delays.origin_delay_stats(flights), read_airport_file(spark, airport_file))
    return geo.airport_map(materialize(rows), min_flights, exclude)


def route_map_from_files(spark: SparkSession, flight_files: str, airport_file: str) -> DataFrame:
    """The route delay map from raw files."""
    flights = flights_from_files(spark, flight_files)
    rows = geo.route_geo(delays.route_delay_stats(flights), read_airport_file(spark, airport_file))
    return geo.route_map(materialize(rows))


def carrier_chart_from_files(spark: SparkSession, flight_files: str, origin: str | None = None,
                             carriers: Sequence[str] | None = None) -> DataFrame:
    """One airport's late-departure delay per month for three carriers, from raw files."""
    return carrier_chart(flights_from_files(spark, flight_files), origin, carriers)


def heatmap_from_files(spark: SparkSession, flight_files: str,
                       origin: str | None = None) -> DataFrame:
    """One airport's weekday-by-hour late-departure matrix, from raw files."""
    flights = flights_from_files(spark, flight_files)
    return delays.weekday_hour_matrix(flights, resolve_origin(flights, origin))


def model_evaluation_from_files(spark: SparkSession, flight_files: str,
                                origin: str | None = None, reg_param: float = 0.0) -> DataFrame:
    """Train the delay model on 70% of one airport's flights and evaluate it on the rest."""
    flights = flights_from_files(spark, flight_files)
    origin = resolve_origin(flights, origin)
    rows = m.with_label(delays.flights_from(flights, origin).where(F.col("hour").isNotNull()))
    # Line ids depend on how the files were split; a flight's own values don't.
    values = [c for c in rows.columns if c != "line_id"]
    rows = rows.withColumn("flight", F.to_json(F.struct(*values)))
    rows = training_copy(m.train_test_split(rows, "flight").drop("flight"))
    model = m.train_delay_model(rows.where(F.col("split") == "train"), reg_param)
    scored = m.predict_delay(model, rows.where(F.col("split") == "test"))
    return m.with_accuracy(m.confusion_counts(scored))
