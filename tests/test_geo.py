"""Airport joins, relative scores and map geometry."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import EARTH_RADIUS_M
from tarmac.operators import delays, geo
from tarmac.plans import geography
from tarmac.sources.airports import parse_airport_lines
from tarmac.sources.flight_text import ingest_flights
from tests.fixtures import AIRPORT_LINES, FLIGHT_LINES, airport_rows, line_rows


@pytest.fixture(scope="module")
def flights(spark):
    lines = spark.createDataFrame(line_rows(FLIGHT_LINES),
                                  "line_id bigint, source_file string, value string")
    return ingest_flights(lines).cache()


@pytest.fixture(scope="module")
def airports(spark):
    return parse_airport_lines(
        spark.createDataFrame(airport_rows(AIRPORT_LINES), "line_no bigint, value string"))


def test_airport_join_matches_exact_codes(flights, airports):
    got = geo.airport_geo(delays.origin_delay_stats(flights), airports)
    assert sorted(r["origin"] for r in got.collect()) == ["CLE", "JFK", "LAX"]


def test_route_join_drops_unmatched_end(flights, airports):
    got = geo.route_geo(delays.route_delay_stats(flights), airports).collect()
    assert len(got) == 4
    assert all(r["dest"] != "ZZZ" for r in got)
    assert set(got[0].asDict()) == {"origin", "origin_lat", "origin_lng", "dest", "dest_lat",
                                    "dest_lng", "avg_delay", "traffic"}


def test_duplicated_code_multiplies_rows(spark, flights):
    lines = AIRPORT_LINES + ['9,"Old Kennedy","New York","United States","JFK","KJFK",40.0,'
                             '-73.0,13,-5,"A","America/New_York"']
    airports = parse_airport_lines(
        spark.createDataFrame(airport_rows(lines), "line_no bigint, value string"))
    joined = geo.airport_geo(delays.origin_delay_stats(flights), airports)
    assert joined.where(F.col("origin") == "JFK").count() == 2
    routes = geo.route_geo(delays.route_delay_stats(flights), airports)
    assert routes.where((F.col("origin") == "LAX") & (F.col("dest") == "JFK")).count() == 2
    dup = geo.duplicate_iata_codes(airports).collect()
    assert [(r["iata"], r["n_lines"], r["line_nos"]) for r in dup] == [("JFK", 2, [1, 5])]


def test_join_drops_lists_missing_codes(flights, airports):
    got = [tuple(r) for r in geo.airport_join_drops(flights, airports).collect()]
    assert got == [("ZZZ", 0, 1)]


def test_zscore_has_mean_zero_and_unit_population_deviation(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 4, 8, 16]], "avg_delay double")
    z = [r["z"] for r in geo.zscore(df, "avg_delay").collect()]
    mean = sum(z) / len(z)
    assert abs(mean) < 1e-12
    assert abs(math.sqrt(sum((v - mean) ** 2 for v in z) / len(z)) - 1) < 1e-12


def test_single_airport_gives_null_score_and_marker(spark):
    df = spark.createDataFrame([("A", 5, 3.0)], "origin string, n_flights bigint, avg_delay double")
    row = geo.traffic_scale(geo.delay_score(df)).first()
    assert row["delay_score"] is None and row["marker_size"] is None


def test_score_band_and_marker(spark):
    df = spark.createDataFrame([("A", 10, 0.0), ("B", 30, 10.0)],
                               "origin string, n_flights bigint, avg_delay double")
    got = {r["origin"]: r for r in geo.severity_band(geo.traffic_scale(geo.delay_score(df)),
                                                     20).collect()}
    assert got["A"]["delay_score"] == pytest.approx(1 / (1 + math.e))
    assert got["B"]["band"] == math.floor(20 / (1 + math.exp(-1)))
    assert got["B"]["marker_size"] == pytest.approx(30 * 4000.0 / 20)


def test_mercator_corner_is_origin(spark):
    df = spark.createDataFrame([(22.0, -130.0), (40.64, -73.78)], "lat double, lng double")
    got = df.select(*geo.project_point("lat", "lng")).collect()
    assert got[0]["x"] == pytest.approx(0.0, abs=1e-6) and got[0]["y"] == pytest.approx(0, abs=1e-6)
    expect_x = EARTH_RADIUS_M * math.radians(-73.78 + 130)
    assert got[1]["x"] == pytest.approx(expect_x)
    assert got[1]["y"] == pytest.approx(EARTH_RADIUS_M * (_m(40.64) - _m(22.0)))


def _m(lat: float) -> float:
    return math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))


def test_map_labels(spark):
    df = spark.createDataFrame([("HNL", 70000), ("JFK", 70000), ("CLE", 10)],
                               "origin string, n_flights bigint")
    got = {r["origin"] for r in geo.busy_airports(df, 60000, ["HNL"]).collect()}
    assert got == {"JFK"}


def _draws(rows, draws, rng):
    """Plain version: every record drawn by itself, its copies with it."""
    ids = sorted({r[0] for r in rows})
    for _ in range(draws):
        times = dict(zip(ids, rng.poisson(1, len(ids))))
        sums = {}
        for record, origin, delay in rows:
            n, total = sums.get(origin, (0, 0))
            sums[origin] = n + times[record], total + times[record] * delay
        yield {o: total / n for o, (n, total) in sums.items() if n}


def test_score_intervals_equal_drawing_every_record(spark):
    rng = np.random.default_rng(3)
    rows = [(k, "ABCD"[k % 4], int(rng.normal(5 * (k % 4), 20))) for k in range(400)]
    rows += [r for r in rows if r[0] % 7 == 0] + [(1000, "E", 30)]
    flights = spark.createDataFrame(rows, "record_id bigint, origin string, dep_delay int")
    lines = spark.createDataFrame([(k, c) for k, c in enumerate("ABCDEE")], "line_no bigint, iata string")
    redrawn = geo.redrawn_delays(flights)
    got = {(r["origin"], r["line_no"]): (r["low"], r["high"]) for r in geo.score_intervals(redrawn, lines).collect()}
    scores = {c: [] for c in "ABCDE"}
    for means in _draws(rows, 4000, rng):
        listed = [means[c] for c in "ABCDEE" if c in means]
        for c, mean in means.items():
            scores[c].append(1 / (1 + math.exp(-(mean - np.mean(listed)) / np.std(listed))))
    assert set(got) == {(c, k) for k, c in enumerate("ABCDEE")} and got["E", 4] == got["E", 5]
    for (c, _), ends in got.items():
        low, high = np.percentile(scores[c], [2.5, 97.5])
        assert ends == pytest.approx((low, high), abs=(high - low) / 4), c
    again = geo.score_intervals(geo.redrawn_delays(flights.repartition(5, "dep_delay")), lines).collect()
    assert {(r["origin"], r["line_no"]): (r["low"], r["high"]) for r in again} == got


def test_score_intervals_of_the_map(spark, sf0001):
    got = {(r["origin"], r["line_no"]): r for r in geography.airport_score_intervals(spark, sf0001).collect()}
    want = geography.airport_delay_score(spark, sf0001).collect()
    assert len(got) == len(want)
    for r in want:
        found = got[r["origin"], r["line_no"]]
        assert found["delay_score"] == pytest.approx(r["delay_score"]) and found["n_flights"] == r["n_flights"]
        assert 0 <= found["low"] <= found["high"] <= 1
