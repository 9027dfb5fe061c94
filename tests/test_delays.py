"""Delay summaries on hand-computed flights."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import pytest

from tarmac.operators import delays
from tarmac.sources.flight_text import ingest_flights
from tests.fixtures import FLIGHT_LINES, line_rows


@pytest.fixture(scope="module")
def flights(spark):
    lines = spark.createDataFrame(line_rows(FLIGHT_LINES),
                                  "line_id bigint, source_file string, value string")
    return ingest_flights(lines).cache()


def test_origin_stats(flights):
    got = {r["origin"]: (r["n_flights"], r["avg_delay"]) for r in
           delays.origin_delay_stats(flights).collect()}
    assert got == {"JFK": (5, pytest.approx(19.6)), "LAX": (1, 60.0), "CLE": (1, 0.0)}
    assert sum(n for n, _ in got.values()) == flights.count()


def test_carrier_slots_pad_to_three():
    assert delays.carrier_slots(["AA"]) == ["AA", None, None]
    assert delays.carrier_slots(["AA", "UA", "US"]) == ["AA", "UA", "US"]
    with pytest.raises(ValueError):
        delays.carrier_slots(["AA", "UA", "US", "DL"])


def test_route_stats_and_distance(flights):
    routes = delays.route_delay_stats(flights)
    got = {(r["origin"], r["dest"]): r for r in routes.collect()}
    assert len(got) == 5
    assert got[("JFK", "CLE")]["traffic"] == 2
    assert got[("JFK", "CLE")]["avg_distance"] == 425.5
    assert got[("JFK", "CLE")]["avg_delay"] == 28.0
    dist = {(r["origin"], r["dest"]): r["distance"] for r in
            delays.route_distance(routes).collect()}
    assert dist[("JFK", "CLE")] == 425
    assert [r["distance"] for r in delays.route_distance_between(routes, "JFK", "CLE")
            .collect()] == [425]
    assert delays.route_distance_between(routes, "CLE", "ZZZ").count() == 0
    assert sum(r["traffic"] for r in got.values()) == flights.count()


def test_carrier_month_delay(flights):
    got = sorted(tuple(r) for r in delays.carrier_month_delay(flights, "JFK").collect())
    assert got == [("AA", 1, 28.0), ("US", 2, 30.0)]


def test_carrier_month_pivot_keeps_nulls(flights):
    got = {r["month"]: (r["carrier_1"], r["carrier_2"], r["carrier_3"]) for r in
           delays.carrier_month_pivot(delays.carrier_month_summary(flights), "JFK", ["AA", "UA", "US"]).collect()}
    assert got == {1: (28.0, None, None), 2: (None, None, 30.0)}


def test_pivot_month_with_only_unlisted_carriers_still_appears(flights):
    got = {r["month"]: r["carrier_1"] for r in
           delays.carrier_month_pivot(delays.carrier_month_summary(flights), "JFK", ["UA", None, None]).collect()}
    assert got == {1: None, 2: None}


def test_weekday_hour_delay_and_matrix(flights):
    got = sorted(tuple(r) for r in delays.weekday_hour_delay(flights, "JFK").collect())
    assert got == [(2, 18, 28.0), (7, 24, 30.0)]
    matrix = {r["day_of_week"]: r.asDict() for r in
              delays.weekday_hour_matrix(flights, "JFK").collect()}
    assert sorted(matrix) == [2, 7]
    assert matrix[2]["h18"] == 28.0 and matrix[7]["h24"] == 30.0
    assert len(matrix[2]) == 26
    assert all(v is None for k, v in matrix[2].items() if k not in ("day_of_week", "h18"))


def test_destinations_are_exact(spark, flights):
    got = sorted(r["dest"] for r in delays.destinations(flights, "JFK").collect())
    assert got == ["CLE", "LAX", "ZZZ"]
    assert delays.destinations(flights, "jfk").count() == 0
    assert delays.destinations(flights, "JFK ").count() == 0


def test_busiest_origin_and_top_carriers(flights):
    assert delays.busiest_origin(flights) == "JFK"
    assert delays.top_carriers(delays.flights_from(flights, "JFK"), 3) == ["AA", "UA", "US"]


def test_top_delayed_routes_ranks_with_ties_by_code(spark):
    routes = spark.createDataFrame(
        [("B", "X", 1, 10.0), ("A", "Y", 2, 10.0), ("A", "X", 3, 12.0), ("C", "Z", 4, 1.0)],
        "origin string, dest string, traffic bigint, avg_delay double")
    got = [tuple(r) for r in delays.top_delayed_routes(routes, 3).orderBy("rank").collect()]
    assert got == [(1, "A", "X", 3, 12.0), (2, "A", "Y", 2, 10.0), (3, "B", "X", 1, 10.0)]
    assert delays.top_delayed_routes(routes, 10).count() == 4


def test_quantiles_and_distinct_estimate(spark):
    rows = [("H", "D%d" % (i % 40), i - 50) for i in range(1000)] + [("S", "D1", 7)]
    df = spark.createDataFrame(rows, "origin string, dest string, dep_delay int")
    q = {r["origin"]: r for r in delays.delay_quantiles(df).collect()}
    assert q["S"]["p50"] == q["S"]["p99"] == 7
    assert abs(q["H"]["p50"] - 449) <= 10 and abs(q["H"]["p90"] - 849) <= 10
    est = {r["origin"]: r["n_dest_approx"] for r in
           delays.destination_count_estimate(df).collect()}
    assert abs(est["H"] - 40) <= 2 and est["S"] == 1


def test_exclusion_summary_counts_each_row_once(spark):
    fields = ["year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time", "arr_time",
              "crs_arr_time", "dep_delay", "distance", "cancelled", "diverted"]
    full = [2007, 1, 2, 3, 900, 900, 1000, 1000, 0, 425]
    no_arrival = [*full[:6], None, *full[7:]]
    rows = [("A", "AA", "B", *values) for values in
            ([*full, 0, 0], [*full, 0, 0], [*no_arrival, 1, 0], [*no_arrival, 0, 1], [*no_arrival, 0, 0])]
    schema = "origin string, carrier string, dest string, " + ", ".join(f"{c} int" for c in fields)
    got = delays.exclusion_summary(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [("A", 5, 2, 1, 1, 1)]


def test_carryover_is_null_where_delays_never_vary(spark):
    rows = [("A", day, hour * 100, 5) for day in (1, 2) for hour in (8, 9, 10)]                  # always 5
    rows += [("B", 1, 800, 0), ("B", 1, 900, 10), ("B", 2, 800, 10), ("B", 2, 900, 30), ("B", 2, 1100, 99)]
    rows += [("C", 1, 800, 0), ("C", 1, 1000, 10)]                                               # no pair of hours
    frame = spark.createDataFrame([(*r, 2007, 3) for r in rows], "origin string, day_of_month int, crs_dep_time int, "
                                                                 "dep_delay int, year int, month int")
    got = {r["origin"]: tuple(r)[1:] for r in delays.hourly_carryover(frame).collect()}
    assert got == {"A": (4, 0.0, None), "B": (2, 15.0, pytest.approx(1.0))}


def test_punctuality_report_by_hand(spark):
    causes = {"carrier_delay": 10, "weather_delay": 0, "nas_delay": 3, "security_delay": 0, "late_aircraft_delay": 7}
    rows = [("A", 2007, 1, 0, 0, 20, *causes.values()), ("A", 2007, 1, 0, 0, 15, *[None] * 5),
            ("A", 2007, 1, 1, 0, None, *[None] * 5), ("A", 2007, 2, 0, 1, None, *[None] * 5)]
    schema = ("origin string, year int, month int, cancelled int, diverted int, dep_delay int, "
              + ", ".join(f"{c} int" for c in causes))
    got = sorted(tuple(r) for r in delays.punctuality_report(spark.createDataFrame(rows, schema)).collect())
    assert got == [("A", 2007, 1, 3, 1, 0, 2, 1, 50.0, 17.5, 10, 0, 3, 0, 7),
                   ("A", 2007, 2, 1, 0, 1, 0, 0, None, None, 0, 0, 0, 0, 0)]


def test_period_quantiles_from_daily_sketches(spark):
    rows = [("H", (i * 7919) % 5000 - 100, 2007, 1 + i % 12, 1 + i % 25) for i in range(60_000)] + [("S", 7, 2007, 3, 5)]
    flights = spark.createDataFrame(rows, "origin string, dep_delay int, year int, month int, day_of_month int")
    periods = [(dt.date(2007, 1, 1), dt.date(2007, 12, 31)), (dt.date(2007, 3, 5), dt.date(2007, 3, 5)),
               (dt.date(2007, 2, 20), dt.date(2007, 3, 10)), (dt.date(2006, 1, 1), dt.date(2006, 12, 31))]
    got = delays.period_quantiles(delays.daily_delay_sketches(flights), periods).collect()
    seen = set()
    for r in got:
        values = sorted(d for o, d, *day in rows if o == r["origin"] and r["from_date"] <= dt.date(*day) <= r["to_date"])
        assert r["n_flights"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            first, last = bisect.bisect_left(values, r[name]) + 1, bisect.bisect_right(values, r[name])
            assert first <= last
            assert first <= math.ceil((q + 0.01) * len(values)) and last >= math.floor((q - 0.01) * len(values))
        seen.add((r["from_date"], r["origin"]))
    assert seen == {(p[0], "H") for p in periods[:3]} | {(p[0], "S") for p in periods[:3]}
