"""Removing re-deliveries and keeping the latest version of each flight."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators.versions import dedupe_records, delay_report_as_of, latest_versions, merge_latest
from tarmac.plans import records as pr

SCHEMA = ("record_id bigint, year int, month int, day_of_month int, carrier string, "
          "flight_num int, origin string, dest string, crs_dep_time int, dep_delay int, "
          "loaded_at timestamp")
T0 = dt.datetime(2007, 2, 1)


def _row(record_id, flight, delay, day):
    return (record_id, 2007, 1, flight, "AA", flight, "JFK", "LAX", 900, delay,
            T0 + dt.timedelta(days=day))


def test_dedupe_keeps_one_row_per_record_id_and_corrections(spark):
    rows = [_row(1, 1, 5, 0), _row(1, 1, 5, 0), _row(1, 1, 5, 0), _row(2, 1, 9, 3), _row(3, 2, 0, 1)]
    got = sorted(tuple(r) for r in dedupe_records(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [r[0] for r in got] == [1, 2, 3]


def test_latest_version_prefers_later_load_then_larger_id(spark):
    rows = [_row(1, 1, 5, 0), _row(2, 1, 9, 3), _row(7, 2, 1, 2), _row(4, 2, 8, 2), _row(5, 3, 0, 0)]
    got = {r["flight_num"]: (r["record_id"], r["dep_delay"]) for r in
           latest_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (2, 9), 2: (7, 1), 3: (5, 0)}


def test_hot_key_holding_most_rows(spark):
    rows = [_row(i, 1, i % 50, i % 30) for i in range(3000)] + [_row(99999, 2, 1, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(8)
    got = {r["flight_num"]: r["record_id"] for r in latest_versions(df).collect()}
    latest_day = max(i % 30 for i in range(3000))
    assert got[1] == max(i for i in range(3000) if i % 30 == latest_day)
    assert got[2] == 99999


versions = st.lists(st.tuples(st.integers(1, 40), st.integers(1, 4), st.integers(0, 9),
                              st.integers(-10, 100)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions, st.integers(1, 4))
def test_merging_batches_in_load_order_equals_one_pass(spark, data, n_batches):
    rows = [_row(rid, flight, delay, day) for rid, flight, day, delay in data]
    df = spark.createDataFrame(rows, SCHEMA)
    one_pass = sorted(tuple(r) for r in latest_versions(df).collect())
    days = sorted({r[-1] for r in rows})
    cuts = [days[int(i * len(days) / n_batches)] for i in range(1, n_batches)] + [None]
    stored, lower = None, None
    for upper in cuts:
        batch = df
        if lower is not None:
            batch = batch.where(batch.loaded_at >= lower)
        if upper is not None:
            batch = batch.where(batch.loaded_at < upper)
        stored = spark.createDataFrame(merge_latest(stored, batch).collect(), SCHEMA)
        lower = upper
    assert sorted(tuple(r) for r in stored.collect()) == one_pass


def test_latest_versions_job_resumes_and_reruns_idempotently(spark):
    import tempfile

    from pyspark.sql import functions as F

    folder = tempfile.mkdtemp(prefix="tarmac-records-")
    rows = [_row(i, i % 7, (i * 13) % 40, (i * 11) % 95) for i in range(120)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("month", F.lit(1) + F.col("flight_num") % 3)
    df.write.parquet(f"{folder}/flight_records.parquet")
    one_pass = sorted(tuple(r) for r in latest_versions(df).collect())
    table = f"{folder}/latest"
    first = df.where(F.date_trunc("month", "loaded_at") == F.lit(T0))
    pr.merge_batch(spark, table, first)
    (spark.createDataFrame([(T0,)], "batch_start timestamp_ntz")
     .write.parquet(f"{table}/_merged_batches"))
    resumed = pr.latest_flight_versions(spark, folder, out_path=table)
    assert sorted(tuple(r) for r in resumed.select(*df.columns).collect()) == one_pass
    again = pr.latest_flight_versions(spark, folder, out_path=table)
    assert sorted(tuple(r) for r in again.select(*df.columns).collect()) == one_pass


def test_period_that_grew_after_its_merge_is_merged_again(spark, tmp_path):
    rows = [(*_row(i, i, 5, day)[:-1], dt.datetime(2007, month, day)) for i, (month, day) in
            enumerate([(1, 5), (2, 3), (2, 20), (2, 25)])]
    folder, table = str(tmp_path / "data"), str(tmp_path / "table")
    landed = spark.createDataFrame(rows, SCHEMA)
    landed.where("loaded_at < '2007-02-10'").write.parquet(f"{folder}/flight_records.parquet")
    assert pr.latest_flight_versions(spark, folder, out_path=table).count() == 2
    landed.where("loaded_at >= '2007-02-10'").write.mode("append").parquet(f"{folder}/flight_records.parquet")
    assert pr.latest_flight_versions(spark, folder, out_path=table).count() == 4


def test_few_changes_do_not_rewrite_their_month(spark, tmp_path):
    def files():
        return {f.name for f in (tmp_path / "table").glob("year=*/month=*/*.parquet")}

    table = str(tmp_path / "table")
    rows = [_row(i, i, 5, 0) for i in range(40)]
    pr.merge_batch(spark, table, spark.createDataFrame(rows, SCHEMA))
    first = files()
    for batch in ([_row(100, 1, 60, 9), _row(100, 1, 60, 9)], [_row(101, 1, 70, 12), _row(102, 2, 80, 12)], [_row(99, 1, 1, 3)]):
        for _ in range(2):
            pr.merge_batch(spark, table, spark.createDataFrame(batch, SCHEMA))
        rows += batch
        landed = spark.createDataFrame(rows, SCHEMA)
        latest = sorted(map(tuple, latest_versions(landed).collect()))
        assert files() == first
        assert sorted(map(tuple, pr.latest_flights(spark, table, landed.schema, {(2007, 1)}).collect())) == latest
    many = [_row(200 + i, i, 9, 20) for i in range(20)]
    pr.merge_batch(spark, table, spark.createDataFrame(many, SCHEMA))
    latest = sorted(map(tuple, latest_versions(spark.createDataFrame(rows + many, SCHEMA)).collect()))
    assert not files() & first
    assert sorted(map(tuple, spark.read.parquet(table).select(*landed.columns).collect())) == latest


def _report(records, dates):
    """The report, from the records known on each date."""
    key = ("year", "month", "day_of_month", "carrier", "flight_num", "origin", "dest", "crs_dep_time")
    rows = set()
    for day in dates:
        latest, groups = {}, {}
        for r in records:
            if r["loaded_at"] < dt.datetime.combine(day, dt.time()):
                flight = tuple(r[c] for c in key)
                if flight not in latest or (r["loaded_at"], r["record_id"]) > (latest[flight]["loaded_at"],
                                                                              latest[flight]["record_id"]):
                    latest[flight] = r
        for r in latest.values():
            groups.setdefault((day, r["origin"], r["year"], r["month"]), []).append(r)
        for group, flights in groups.items():
            delays = [r["dep_delay"] for r in flights if r["dep_delay"] is not None]
            rows.add((*group, len(flights), sum(r["cancelled"] == 1 for r in flights), sum(d > 15 for d in delays),
                      round(sum(delays) / len(delays), 9) if delays else None))
    return rows


def test_report_as_of_each_date_equals_that_of_the_records_known_then(spark, sf0001):
    rows = [(*_row(1, 1, 5, 0), 0), (*_row(1, 1, 5, 0), 0), (*_row(2, 1, 90, 3), 0), (*_row(3, 1, None, 40), 1),
            (*_row(4, 2, 20, 40), 0), (*_row(9, 3, 16, 28), 0), (*_row(8, 3, 15, 28), 0)]
    small = spark.createDataFrame(rows, SCHEMA + ", cancelled int")
    dates = [dt.date(2007, 2, 1), dt.date(2007, 2, 2), dt.date(2007, 2, 4), dt.date(2007, 2, 5), dt.date(2007, 3, 1),
             dt.date(2007, 3, 2), dt.date(2007, 4, 1)]
    landed = spark.read.parquet(f"{sf0001}/flight_records.parquet")
    for records, days in ((small, dates), (landed, [dt.date(2007, m, 1) for m in range(2, 13)] + [dt.date(2009, 1, 1)])):
        got = [(*tuple(r)[:7], None if r["avg_delay"] is None else round(r["avg_delay"], 9))
               for r in delay_report_as_of(records, days).collect()]
        assert len(got) == len(set(got)) and set(got) == _report(records.collect(), days)
