"""Raw flight lines: splitting, header removal, typing, rejects and profile."""

from __future__ import annotations

import bz2
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.sources import flight_text as ft
from tests.fixtures import FLIGHT_LINES, HEADER, line_rows

LINE_SCHEMA = "line_id bigint, source_file string, value string"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(line_rows(FLIGHT_LINES), LINE_SCHEMA)


def test_split_keeps_empty_fields_and_carriage_return(spark):
    rows = [(1, "f", "a,,b,"), (2, "f", ""), (3, "f", ',"x,y"'), (4, "f", "a,b\r")]
    got = {r["line_id"]: r["fields"] for r in
           ft.split_fields(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got[1] == ["a", "", "b", ""]
    assert got[2] == [""]
    assert got[3] == ["", '"x', 'y"']
    assert got[4] == ["a", "b\r"]


def test_header_is_first_line_and_every_exact_copy_is_dropped(spark, lines):
    assert ft.header_line(lines) == HEADER
    extra = spark.createDataFrame(
        [(100, "g", HEADER.lower()), (101, "g", "\ufeff" + HEADER), (102, "g", HEADER + "\r")],
        LINE_SCHEMA)
    kept = ft.drop_header(lines.unionByName(extra))
    values = [r["value"] for r in kept.collect()]
    assert HEADER not in values
    assert len(values) == 11 + 3


def test_parse_keeps_records_one_to_seven(lines):
    flights = ft.ingest_flights(lines).orderBy("line_id").collect()
    assert [r["line_id"] for r in flights] == [2, 3, 4, 5, 6, 7, 8]
    assert [r["dep_delay"] for r in flights] == [15, 16, 40, -3, 30, 60, 0]
    assert flights[2]["distance"] == 426
    assert flights[2]["dep_time"] == 1840
    assert [r["dep_delayed"] for r in flights] == [False, True, True, False, True, True, False]
    assert [r["hour"] for r in flights] == [9, 18, 18, 0, 24, 10, 7]


def test_parse_flags_each_failure(lines):
    parsed = {r["line_id"]: r for r in ft.parse_flight_fields(lines).collect()}
    assert 1 not in parsed and 13 not in parsed
    assert parsed[9]["dep_time"] is None and not parsed[9]["all_ok"]
    assert parsed[10]["arr_time"] is None and not parsed[10]["all_ok"]
    assert parsed[11]["crs_dep_time"] is None and not parsed[11]["all_ok"]
    assert parsed[12]["carrier"] is None and not parsed[12]["all_ok"]
    assert parsed[12]["year"] == 2007


def test_conversion_rules(spark):
    from tarmac.functions.columns import strict_int, truncating_int
    cases = [" 12 ", "+5", "-3", "12.7", "NA", "", "900.0", "1e3", "-3.9", "40.9",
             "99999999999", "12d", "inf", "nan", ".5", "5."]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: (r["i"], r["t"]) for r in
           df.select("s", strict_int("s").alias("i"), truncating_int("s").alias("t")).collect()}
    assert got[" 12 "] == (12, 12)
    assert got["+5"] == (5, 5)
    assert got["12.7"] == (None, 12)
    assert got["-3.9"] == (None, -3)
    assert got["40.9"] == (None, 40)
    assert got["900.0"] == (None, 900)
    assert got["1e3"] == (None, 1000)
    assert got["NA"] == (None, None)
    assert got[""] == (None, None)
    assert got["99999999999"] == (None, None)
    assert got["12d"] == (None, None)
    assert got["inf"] == (None, None)
    assert got["nan"] == (None, None)
    assert got[".5"] == (None, 0)
    assert got["5."] == (None, 5)


def test_reject_summary_counts_each_line_once(lines):
    got = {r["reason"]: (r["n_lines"], r["n_files"]) for r in ft.reject_summary(lines).collect()}
    assert got == {"header": (2, 1), "kept": (7, 1), "bad_decimal": (2, 1),
                   "bad_strict": (1, 1), "short": (1, 1)}


def test_profile(lines):
    row = ft.profile_lines(lines).first()
    assert (row["n_lines"], row["n_header_lines"], row["n_records"]) == (13, 2, 11)
    assert len(row["header_fields"]) == 19
    assert row["first_record"][16] == "JFK"
    assert row["first_record_fields"] == 19


def test_profile_of_empty_input(spark):
    row = ft.profile_lines(spark.createDataFrame([], LINE_SCHEMA)).first()
    assert row["n_lines"] == 0 and row["n_records"] == 0
    assert row["header_fields"] is None and row["first_record"] is None


def test_ingest_of_empty_input_is_empty(spark):
    assert ft.ingest_flights(spark.createDataFrame([], LINE_SCHEMA)).count() == 0


def test_scan_lines_reads_plain_and_bzip2_files(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-lines-")
    text = "\n".join(FLIGHT_LINES) + "\n"
    with open(os.path.join(folder, "on_time_2007_01.csv"), "w") as f:
        f.write(text)
    with bz2.open(os.path.join(folder, "on_time_2007_02.csv.bz2"), "wt") as f:
        f.write(text)
    lines = ft.scan_lines(spark, folder)
    assert lines.count() == 2 * len(FLIGHT_LINES)
    assert ft.header_line(lines) == HEADER
    flights = ft.ingest_flights(lines)
    assert flights.count() == 14
    per_file = {r["source_file"]: r["n"] for r in
                lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sorted(per_file.values()) == [13, 13]


# Field texts mixing valid numbers, decimals, junk and edge forms; invented for the test.
_TEXTS = ["", "NA", " 12 ", "12", "-3", "+7", "2400", "900.0", "-3.9", "40.9", "1e3", ".5",
          "5.", "12d", "inf", "99999999999", "2147483648", "-2147483648", "AA", " JFK", "x y",
          "1 2", "\t8", "0", "3\r"]


_NUMBERS = ["12", " 12 ", "-3", "+7", "2400", "-3.9", "40.9", "1e3", ".5", "5.", "0", "\t8",
            "3\r", "-2147483648"]
# A valid record to mutate; invented for the test.
_VALID = ["2007", "1", "2", "3", "915", "900", "1215", "1200", "AA", "1", "N1", "180", "180",
          "160", "15", "15", "JFK", "LAX", "2475"]


@st.composite
def _line(draw):
    fields = list(_VALID) + draw(st.lists(st.sampled_from(_TEXTS), max_size=3))
    for i in draw(st.sets(st.integers(0, len(fields) - 1), max_size=3)):
        fields[i] = draw(st.sampled_from(_TEXTS + _NUMBERS))
    keep = draw(st.integers(15, len(fields))) if draw(st.integers(0, 4)) == 0 else len(fields)
    return fields[:keep]


@given(st.lists(_line(), min_size=1, max_size=25))
@settings(max_examples=30, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
def test_fast_ingest_equals_parse_then_drop(spark, rows):
    values = [HEADER] + [",".join(r) for r in rows]
    lines = spark.createDataFrame(line_rows(values), LINE_SCHEMA)
    fast = sorted(tuple(r) for r in ft.ingest_flights(lines).collect())
    slow = ft.add_flight_labels(ft.drop_malformed(ft.parse_flight_fields(lines)))
    assert fast == sorted(tuple(r) for r in slow.collect())


def test_fast_ingest_keeps_valid_lines_of_every_form(spark):
    good = "2007,1,2,3, 1840.0 ,+900,-5,1200,A A,x,y,z,w,v,u,1e1,,NA,3\r"
    lines = spark.createDataFrame(line_rows([HEADER, good]), LINE_SCHEMA)
    row = ft.ingest_flights(lines).first()
    assert (row["dep_time"], row["crs_dep_time"], row["arr_time"], row["dep_delay"]) == \
        (1840, 900, -5, 10)
    assert (row["carrier"], row["origin"], row["dest"], row["distance"]) == ("A A", "", "NA", 3)
