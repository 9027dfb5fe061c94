"""Fair ranking of routes and changes of their punctuality, by hand and against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tarmac.operators import routes
from tarmac.plans import analysis

FLIGHT = "origin string, dest string, dep_delay int, year int, month int, day_of_month int"


def _flights(spark, rows):
    return spark.createDataFrame([(a, b, d, 2007, 3, day) for a, b, d, day in rows], FLIGHT)


def test_ranking_draws_small_routes_to_the_mean(spark):
    rows = [("A", "B", d, 1) for d in (10, 20, 30, 40)] + [("A", "C", d, 1) for d in (0, 0, 4, 4)] + [("B", "C", 60, 1)]
    got = {(r["origin"], r["dest"]): r for r in routes.fair_route_ranking(_flights(spark, rows)).collect()}
    mean = 168 / 9
    within = (500 + 16) / 6
    between = (4 * (25 - mean)**2 + 4 * (2 - mean)**2 + (60 - mean)**2 - 2 * within) / (9 - 33 / 9)
    for route, n, m in ((("A", "B"), 4, 25), (("A", "C"), 4, 2), (("B", "C"), 1, 60)):
        assert got[route]["expected_delay"] == pytest.approx(mean + (m - mean) * between / (between + within / n))
    assert [got[r]["rank"] for r in (("B", "C"), ("A", "B"), ("A", "C"))] == [1, 2, 3]


@pytest.mark.parametrize("rows", [
    [("A", "B", 5, 1), ("A", "C", 9, 1)],                                          # one flight each
    [("A", "B", 5, 1), ("A", "B", 9, 1)],                                          # one route
    [("A", "B", 0, 1), ("A", "B", 90, 1), ("A", "C", 1, 1), ("A", "C", 90, 1)],    # they differ less than by chance
])
def test_routes_that_cannot_be_told_apart_share_the_first_rank(spark, rows):
    got = routes.fair_route_ranking(_flights(spark, rows)).collect()
    mean = sum(r[2] for r in rows) / len(rows)
    assert {(r["rank"], r["expected_delay"]) for r in got} == {(1, mean)}


def test_ranking_of_no_flights(spark):
    assert routes.fair_route_ranking(_flights(spark, [])).collect() == []


def test_all_routes_lie_between_their_mean_and_the_overall_mean(spark, sf0001):
    got = analysis.fair_route_ranking(spark, sf0001).collect()
    mean = sum(r["traffic"] * r["avg_delay"] for r in got) / sum(r["traffic"] for r in got)
    for r in got:
        low, high = sorted((mean, r["avg_delay"]))
        assert low - 1e-9 <= r["expected_delay"] <= high + 1e-9


def _plain_periods(n, late, strictness):
    share = sum(late) / sum(n)
    best = None
    for cuts in range(len(n)):
        for inner in combinations(range(1, len(n)), cuts):
            starts = [0, *inner]
            cost = strictness * math.log(sum(n)) * share * (1 - share) * len(starts)
            for a, b in zip(starts, [*inner, len(n)]):
                size, hit = sum(n[a:b]), sum(late[a:b])
                cost += hit * (1 - hit / size)**2 + (size - hit) * (hit / size)**2
            if best is None or cost < best[0] - 1e-9:
                best = cost, starts
    return best[1]


def test_periods_are_the_cheapest_of_all():
    draw = random.Random(4)
    for strictness in (0.2, 1.0, 4.0):
        for _ in range(40):
            n = [draw.randint(1, 6) for _ in range(9)]
            late = [draw.choice((0, k // 2, k)) for k in n]
            assert routes.best_periods(np.array(n), np.array(late), strictness) == _plain_periods(n, late, strictness)


def test_shift_of_one_route(spark):
    rows = [("A", "B", 40 if day > 12 else 0, day) for day in range(1, 25) for _ in range(5)]
    rows += [("A", "C", 16, day) for day in range(1, 11)] + [("A", "D", 99, day) for day in range(1, 10)]
    got = routes.route_delay_shifts(_flights(spark, rows)).collect()
    assert sorted((r["dest"], r["from_date"].day, r["to_date"].day, r["n_flights"], r["n_delayed"], r["late_pct"])
                  for r in got) == [("B", 1, 12, 60, 0, 0.0), ("B", 13, 24, 60, 60, 100.0), ("C", 1, 10, 10, 10, 100.0)]


def test_periods_hold_each_flight_once(spark, sf0001):
    totals = defaultdict(int)
    for r in analysis.route_delay_shifts(spark, sf0001, min_days=2, strictness=1.0).collect():
        totals[r["origin"], r["dest"]] += r["n_flights"]
    traffic = {(r["origin"], r["dest"]): r["traffic"] for r in analysis.route_delay_stats(spark, sf0001).collect()}
    assert totals and all(traffic[route] == n for route, n in totals.items())
