"""Restartable streams: ingest and running summaries equal their batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

from tarmac.operators import delays
from tarmac.sources.flight_text import INGESTED_COLUMNS, ingest_flights
from tarmac.sources.records import valid_flights
from tarmac.streaming import ingest, stats
from tests.conftest import assert_same_rows
from tests.fixtures import FLIGHT_LINES, HEADER

LINE_SCHEMA = "line_id bigint, source_file string, value string"


def _folders():
    base = tempfile.mkdtemp(prefix="tarmac-stream-")
    return f"{base}/landing", f"{base}/table", f"{base}/checkpoint"


def test_ingest_stream_resumes_without_loss_or_repeats(spark):
    monthly = [FLIGHT_LINES, [HEADER] + FLIGHT_LINES[1:8], [HEADER.lower()] + FLIGHT_LINES[2:6]]
    rows, next_id = [], 1
    for month, lines in enumerate(monthly, start=1):
        for value in lines:
            rows.append((next_id, f"on_time_2007_{month:02d}.csv", value))
            next_id += 1
    landing, table, checkpoint = _folders()

    def deliver(i):
        part = [r for r in rows if r[1] == f"on_time_2007_{i + 1:02d}.csv"]
        spark.createDataFrame(part, LINE_SCHEMA).coalesce(1).write.parquet(
            f"{landing}/delivery_{i:03d}")

    deliver(0)
    first = ingest.ingest_until_caught_up(spark, landing, table, checkpoint).count()
    deliver(1)
    deliver(2)
    again = ingest.ingest_until_caught_up(spark, landing, table, checkpoint)
    batch = ingest_flights(spark.createDataFrame(rows, LINE_SCHEMA)).select(*INGESTED_COLUMNS)
    assert first == 7
    assert_same_rows(again.collect(), batch.collect())
    rerun = ingest.ingest_until_caught_up(spark, landing, table, checkpoint)
    assert rerun.count() == batch.count()


def _record(i, origin, dest, delay, loaded):
    return (i, 2007, 1 + i % 12, 1 + i % 28, 1 + i % 7, 900, 900, 1000, 1000, "AA", delay,
            origin, dest, 100 + i % 5, loaded)


RECORD_SCHEMA = ("record_id bigint, year int, month int, day_of_month int, day_of_week int, "
                 "dep_time int, crs_dep_time int, arr_time int, crs_arr_time int, carrier string, "
                 "dep_delay int, origin string, dest string, distance int, loaded_at timestamp")


def test_summary_streams_resume_and_count_late_rows(spark):
    t0 = dt.datetime(2007, 2, 1)
    rows = [_record(i, "HUB" if i % 3 else f"A{i % 4}", f"D{i % 5}", (i * 7) % 90 - 20,
                    t0 + dt.timedelta(days=i % 9)) for i in range(300)]
    rows.append(_record(999, "HUB", "D1", None, t0))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    for start, summary in ((stats.start_origin_stats, delays.origin_delay_stats),
                           (stats.start_route_stats, delays.route_delay_stats)):
        landing, table, checkpoint = _folders()
        days = sorted({r[-1] for r in rows})
        for i, day in enumerate(days[:5]):
            df.where(df.loaded_at == day).coalesce(1).write.parquet(f"{landing}/d{i:03d}")
        stats.run_until_caught_up(start(spark, landing, df.schema, table, checkpoint), spark, table)
        for i, day in enumerate(days[5:], start=5):
            df.where(df.loaded_at == day).coalesce(1).write.parquet(f"{landing}/d{i:03d}")
        got = stats.run_until_caught_up(start(spark, landing, df.schema, table, checkpoint),
                                        spark, table)
        assert_same_rows(got.collect(), summary(valid_flights(df)).collect())


def test_header_comes_from_the_smallest_line_id_whatever_is_read_first(spark, tmp_path):
    lines = [(i, "a.csv", v) for i, v in enumerate(FLIGHT_LINES)]
    folder = str(tmp_path / "landing" / "delivery_0")
    half = len(lines) // 2
    schema = "line_id bigint, source_file string, value string"
    for part in (lines[half:], lines[:half]):  # the later part has the older file
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
    got = ingest.ingest_until_caught_up(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ck"))
    want = ingest_flights(spark.createDataFrame(lines, schema)).select(*INGESTED_COLUMNS)
    assert_same_rows(got.collect(), want.collect())
