"""Airport directory parsing."""

from __future__ import annotations

import os
import tempfile

from tarmac.sources.airports import parse_airport_lines, read_airport_file
from tests.fixtures import AIRPORT_LINES, airport_rows

SCHEMA = "line_no bigint, value string"


def test_four_airports_with_quoted_commas_and_nulls(spark):
    airports = {r["line_no"]: r for r in
                parse_airport_lines(spark.createDataFrame(airport_rows(AIRPORT_LINES), SCHEMA))
                .collect()}
    assert sorted(airports) == [1, 2, 3, 4]
    assert airports[1]["name"] == "Kennedy, New York"
    assert airports[1]["iata"] == "JFK" and airports[1]["lat"] == 40.64
    assert airports[1]["alt"] == 13 and airports[1]["utc_offset"] == -5.0
    assert airports[3]["tz"] == "America/New_York"
    assert airports[4]["iata"] is None and airports[4]["tz"] is None
    assert airports[4]["icao"] == "KXXX"


def test_header_true_drops_the_first_line(spark):
    df = spark.createDataFrame(airport_rows(AIRPORT_LINES), SCHEMA)
    assert [r["line_no"] for r in parse_airport_lines(df, header=True).orderBy("line_no")
            .collect()] == [2, 3, 4]


def test_dirty_lines(spark):
    rows = [
        (1, '5,"Say ""Hi"" Field","Ærø","Florin","AAA","ZZZZ",1.5,2.5,10,1,"E","Etc/Zone1"'),
        (2, ""),
        (3, "   "),
        (4, '6,"Unfinished'),
        (5, '7,"Short","x","y","BBB"'),
        (6, 'x,"Bad numbers","c","d","CCC","YYYY",north,2.5,ten,1.5,"E","Etc/Zone2"'),
        (7, '8,"Dup","c","d","AAA","XXXX",3.5,4.5,11,2,"E","Etc/Zone3"'),
    ]
    got = {r["line_no"]: r for r in parse_airport_lines(spark.createDataFrame(rows, SCHEMA))
           .collect()}
    assert sorted(got) == [1, 6, 7]
    assert got[1]["name"] == 'Say "Hi" Field' and got[1]["city"] == "Ærø"
    assert got[6]["airport_id"] is None and got[6]["lat"] is None and got[6]["alt"] is None
    assert got[6]["lng"] == 2.5 and got[6]["utc_offset"] == 1.5
    assert got[7]["iata"] == got[1]["iata"]


def test_read_airport_file_numbers_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-airports-")
    path = os.path.join(folder, "airports.dat")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(AIRPORT_LINES) + "\n")
    got = read_airport_file(spark, path).orderBy("line_no").collect()
    assert [r["airport_id"] for r in got] == [1, 2, 3, 4]
    assert [r["line_no"] for r in got] == [1, 2, 3, 4]


def test_line_numbers_follow_file_order_across_many_splits(spark):
    from tarmac.sources.airports import scan_airport_lines
    folder = tempfile.mkdtemp(prefix="tarmac-airports-")
    path = os.path.join(folder, "airports.dat")
    lines = [f'{i},"Field {i}","City","Country","A{i:02d}","ZZZZ",1.0,2.0,3,0,"N","Etc/Zone"'
             for i in range(1, 301)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        scanned = scan_airport_lines(spark, path)
        assert scanned.rdd.getNumPartitions() > 5
        got = [(r["line_no"], r["value"]) for r in scanned.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i + 1, v) for i, v in enumerate(lines)]


def test_empty_first_field_and_quotes_inside_unquoted_text(spark):
    tail = ',"AAA","KAAA",1.5,2.5,10,-5,"A","Zone"'
    lines = [(1, ',"Name","City","Country"' + tail), (2, '2,Foo "Bar" Baz,"City","Country"' + tail),
             (3, '3,Foo "Bar,"City","Country"' + tail)]
    rows = parse_airport_lines(spark.createDataFrame(lines, "line_no bigint, value string")).orderBy("line_no").collect()
    assert [(r["airport_id"], r["name"], r["city"], r["iata"]) for r in rows] == [
        (None, "Name", "City", "AAA"), (2, 'Foo "Bar" Baz', "City", "AAA")]
