"""Jobs over raw files equal the same operators over the tables they came from."""

from __future__ import annotations

import bz2
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.operators import delays, geo
from tarmac.plans import files
from tarmac.sources.airports import parse_airport_lines
from tarmac.sources.flight_text import archive_header, ingest_flights
from tests.conftest import assert_same_rows
from tests.fixtures import FLIGHT_LINES, HEADER


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    """The small flight lines and directory lines written out as raw files."""
    folder = tempfile.mkdtemp(prefix="tarmac-raw-")
    lines = spark.read.parquet(f"{sf0001}/flight_lines.parquet").orderBy("line_id").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["source_file"], []).append(r["value"])
    for name, values in by_file.items():
        with bz2.open(os.path.join(folder, name + ".bz2"), "wt", encoding="utf-8",
                      newline="\n") as f:
            f.write("\n".join(values) + "\n")
    directory = os.path.join(folder, "airports.dat")
    airport_rows = spark.read.parquet(f"{sf0001}/airport_lines.parquet").orderBy("line_no").collect()
    with open(directory, "w", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(r["value"] for r in airport_rows) + "\n")
    return os.path.join(folder, "*.bz2"), directory


def _flight_values(rows):
    return sorted(tuple(v for k, v in r.asDict().items() if k != "line_id") for r in rows)


def test_flights_from_files_equal_the_table_ingest(spark, sf0001, raw):
    flight_glob, _ = raw
    from_files = files.flights_from_files(spark, flight_glob).collect()
    from_table = ingest_flights(spark.read.parquet(f"{sf0001}/flight_lines.parquet")).collect()
    assert _flight_values(from_files) == _flight_values(from_table)


def test_airport_map_from_files(spark, sf0001, raw):
    flight_glob, directory = raw
    got = files.airport_map_from_files(spark, flight_glob, directory).drop("line_no")
    flights = ingest_flights(spark.read.parquet(f"{sf0001}/flight_lines.parquet"))
    airports = parse_airport_lines(spark.read.parquet(f"{sf0001}/airport_lines.parquet"))
    want = geo.airport_map(geo.airport_geo(delays.origin_delay_stats(flights), airports)).drop("line_no")
    assert_same_rows(got.collect(), want.collect())


def test_chart_heatmap_and_model_from_files(spark, raw):
    flight_glob, directory = raw
    assert files.carrier_chart_from_files(spark, flight_glob).count() > 0
    assert files.heatmap_from_files(spark, flight_glob).count() > 0
    assert files.route_map_from_files(spark, flight_glob, directory).count() > 0
    ev = files.model_evaluation_from_files(spark, flight_glob).first()
    assert ev["tp"] + ev["tn"] + ev["fp"] + ev["fn"] == ev["n"]
    assert ev["n"] > 0 and 0 <= ev["accuracy"] <= 100


def test_archive_header_is_the_first_line_by_name(spark, tmp_path):
    # Made-up files: the later one is larger and starts with another header.
    folder = tmp_path / "down loads"
    folder.mkdir()
    record = FLIGHT_LINES[1]
    (folder / "a 1.csv").write_text(f"{HEADER}\r\n{record}\r\n", newline="")
    (folder / "b.csv.bz2").write_bytes(bz2.compress("\n".join(["other", HEADER, *[record] * 500]).encode()))
    assert archive_header(spark, str(folder)) == HEADER
    loaded = files.load_flight_archive(spark, str(folder))
    assert "line_id" not in loaded.columns and loaded.count() == 501
    assert files.load_flight_archive(spark, str(folder), str(tmp_path / "table")).distinct().count() == 1


def test_archive_of_no_files_is_an_empty_table(spark, tmp_path):
    assert files.load_flight_archive(spark, str(tmp_path)).count() == 0
