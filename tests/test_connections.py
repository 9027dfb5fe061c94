"""Aircraft chains, trips with changes and missed connections against plain versions and by hand."""

from __future__ import annotations

import heapq
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tarmac.operators import connections
from tarmac.plans import analysis
from tarmac.sources.tables import read_table

LEG = ("leg_id long, tail_num string, month int, day_of_month int, origin string, dest string, crs_dep_time int, "
       "crs_arr_time int, dep_delay int, arr_delay int, year int")


def _legs(spark, rows):
    return spark.createDataFrame([(*r, 2007) for r in rows], LEG)


def _clock(day: date, hhmm: int) -> datetime:
    return datetime.combine(day, datetime.min.time()) + timedelta(minutes=hhmm // 100 * 60 + hhmm % 100)


def _times(r):
    day = date(r["year"], r["month"], r["day_of_month"])
    departs, arrives = _clock(day, r["crs_dep_time"]), _clock(day, r["crs_arr_time"])
    return departs, arrives + timedelta(days=arrives < departs)


def test_delay_is_followed_back_to_where_it_began(spark):
    rows = [
        (1, "N1", 3, 1, "A", "B", 2200, 2330, 60, 60),     # lands at 0:30
        (2, "N1", 3, 2, "B", "C", 15, 100, 50, 40),        # 45 of its 50 minutes come in overnight
        (3, "N1", 3, 2, "C", "D", 200, 300, 20, 0),        # landed at 1:40, so 10 minutes late by aircraft
        (4, "N1", 3, 2, "E", "F", 310, 400, 90, 90),       # the aircraft was moved without a record
        (5, "N1", 3, 2, "F", "A", 500, 600, 16, 10),       # arrived 5:30, turned round by 6:00: all 16 inherited
        (6, "0", 3, 2, "A", "B", 800, 900, 30, 30),
        (7, None, 3, 2, "A", "B", 800, 900, 30, 30),
        (8, "N2", 3, 2, "A", "B", 2400, 30, 15, 15),       # not late enough for a row
        (9, "N2", 3, 3, "B", "A", 100, 200, None, None),   # cancelled, so leg 8 comes just before leg 10
        (10, "N2", 3, 3, "B", "A", 130, 230, 100, 100),
    ]
    got = {r["leg_id"]: tuple(r)[3:] for r in connections.delay_chains(_legs(spark, rows)).collect()}
    assert got == {1: (60, 0, 1, "A", 0), 2: (50, 45, 1, "A", 1), 3: (20, 10, 1, "A", 2), 4: (90, 0, 4, "E", 0),
                   5: (16, 16, 4, "E", 1), 10: (100, 0, 10, "B", 0)}


def test_delay_chains_equal_a_walk_over_each_aircraft(spark, sf0001):
    legs = defaultdict(list)
    for r in read_table(spark, sf0001, "fleet_records").collect():
        if r["dep_delay"] is not None and r["arr_delay"] is not None and r["tail_num"] not in (None, "0"):
            legs[r["tail_num"]].append((_times(r), r))
    want = set()
    for tail, flown in legs.items():
        before, root = None, None
        for (departs, arrives), r in sorted(flown, key=lambda x: (x[0][0], x[1]["leg_id"])):
            inherited = 0
            if before and before[1] == r["origin"]:
                late = (before[0] + timedelta(minutes=30) - departs) // timedelta(minutes=1)
                inherited = max(0, min(late, r["dep_delay"]))
            root = (root[0], root[1], root[2] + 1) if inherited else (r["leg_id"], r["origin"], 0)
            if r["dep_delay"] > 15:
                want.add((r["leg_id"], tail, r["origin"], r["dep_delay"], inherited, *root))
            before = arrives + timedelta(minutes=r["arr_delay"]), r["dest"]
    got = list(map(tuple, analysis.aircraft_delay_chains(spark, sf0001).collect()))
    assert len(got) == len(want) and set(got) == want


def _quickest(routes, origin, dest):
    heap, seen = [(0, 0, origin)], set()
    while heap:
        minutes, legs, at = heapq.heappop(heap)
        if at == dest and legs:
            return legs, minutes - 45
        if at not in seen:
            seen.add(at)
            for to, m in routes.get(at, {}).items():
                heapq.heappush(heap, (minutes + m + 45, legs + 1, to))
    return None, None


def _check_trips(rows, routes, requests):
    wanted = {r[0]: r for r in requests if r[1] is not None and r[1] != r[2] and r[2] not in routes.get(r[1], {})}
    assert sorted(r["request_id"] for r in rows) == sorted(wanted)
    for r in rows:
        assert (r["origin"], r["dest"]) == wanted[r["request_id"]][1:3]
        assert (r["n_legs"], r["minutes"]) == _quickest(routes, r["origin"], r["dest"])
        if r["via"] is None:
            assert r["minutes"] is None
        else:
            stops = [r["origin"], *r["via"], r["dest"]]
            legs = [routes[a][b] for a, b in zip(stops, stops[1:])]
            assert len(legs) == r["n_legs"] and sum(legs) + 45 * (len(legs) - 1) == r["minutes"]


def test_trips_take_more_changes_when_that_is_quicker(spark):
    routes = {"A": {"B": 60, "D": 500}, "B": {"C": 60, "A": 60}, "C": {"D": 60, "E": 100}, "D": {"E": 10}, "X": {"A": 5}}
    flights = [(a, b, m + d, 0) for a, to in routes.items() for b, m in to.items() for d in (-1, 2)]
    flights += [("A", "E", 10, 1), ("B", "E", 0, 0)]   # cancelled, and too short to exist
    requests = [(1, "A", "E"), (2, "A", "E"), (3, "A", "B"), (4, "B", "D"), (5, "E", "A"), (6, None, "A"), (7, "A", "A"),
                (8, "X", "E"), (9, "a", "E"), (10, "A", "Z "), (11, "A", "X")]
    got = connections.trips_with_changes(
        spark.createDataFrame(requests, "request_id long, origin string, dest string"),
        spark.createDataFrame(flights, "origin string, dest string, crs_elapsed_time int, cancelled int")).collect()
    _check_trips(got, routes, requests)
    assert {r["request_id"]: r["via"] for r in got}[8] == ["A", "B", "C"]


def test_trips_equal_a_search_from_each_request(spark, sf0001):
    times = defaultdict(list)
    for r in read_table(spark, sf0001, "fleet_records").where("cancelled = 0").collect():
        times[r["origin"], r["dest"]].append(r["crs_elapsed_time"])
    routes = defaultdict(dict)
    for (a, b), minutes in times.items():
        if int(sum(minutes) / len(minutes)) >= 1:
            routes[a][b] = int(sum(minutes) / len(minutes))
    requests = read_table(spark, sf0001, "trip_requests").select("request_id", "origin", "dest").collect()
    _check_trips(analysis.connecting_trips(spark, sf0001).collect(), routes, requests)


def test_connections_are_counted_across_midnight_and_not_back(spark):
    rows = [
        (1, "x", 3, 1, "A", "H", 2200, 2300, 0, 0), (2, "x", 3, 1, "A", "H", 2100, 2315, 0, 100),
        (3, "x", 3, 1, "H", "B", 2345, 100, 0, 0),         # 45 minutes after leg 1, 30 after leg 2
        (4, "x", 3, 2, "H", "B", 300, 400, 10, 0),         # 240 and 225 minutes
        (5, "x", 3, 2, "H", "C", 110, 400, 4, 0),          # 115 minutes after leg 2, which lands 100 late: 19 remain
        (6, "x", 3, 2, "H", "A", 110, 400, 0, 0),          # back to where both came from
        (7, "x", 3, 2, "H", "C", 301, 400, None, None),
    ]
    got = connections.missed_connections(_legs(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("A", "H", 5, 1, 20.0)]


def test_missed_connections_equal_all_pairs(spark, sf0001):
    latest = {}
    for r in read_table(spark, sf0001, "flight_records").collect():
        key = tuple(r[c] for c in ("year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest", "crs_dep_time"))
        if key not in latest or (r["loaded_at"], r["record_id"]) > (latest[key]["loaded_at"], latest[key]["record_id"]):
            latest[key] = r
    leaving, flown = defaultdict(list), []
    for r in latest.values():
        if r["dep_delay"] is not None and r["arr_delay"] is not None:
            flown.append((r, *_times(r)))
            leaving[r["origin"]].append(flown[-1])
    counts = defaultdict(lambda: [0, 0])
    for r, _, arrives in flown:
        for s, departs, _ in leaving[r["dest"]]:
            if s["dest"] != r["origin"] and timedelta(minutes=45) <= departs - arrives <= timedelta(minutes=240):
                left = departs - arrives + timedelta(minutes=s["dep_delay"] - r["arr_delay"])
                counts[r["origin"], r["dest"]][0] += 1
                counts[r["origin"], r["dest"]][1] += left < timedelta(minutes=20)
    got = {(r["origin"], r["via"]): [r["n_connections"], r["n_missed"]] for r in
           analysis.missed_connections(spark, sf0001).collect()}
    assert got == dict(counts)
    assert all(r["missed_pct"] == pytest.approx(100 * r["n_missed"] / r["n_connections"]) for r in
               analysis.missed_connections(spark, sf0001).collect())
