"""Corrections take back what their flight contributed, in any order of delivery."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.streaming.corrections import corrected_stats, start_corrected_stats

SCHEMA = ("record_id bigint, year int, month int, day_of_month int, carrier string, flight_num int, origin string, "
          "dest string, crs_dep_time int, dep_delay int, loaded_at timestamp")


def _row(record_id, flight, delay, day, month=1, origin="JFK"):
    return (record_id, 2007, month, 1, "AA", flight, origin, "LAX", 900, delay, dt.datetime(2007, 2, 1) + dt.timedelta(day))


@pytest.mark.parametrize("reverse", [False, True])
def test_each_flight_counts_with_its_latest_version(spark, tmp_path, reverse):
    deliveries = [
        [_row(1, 1, 5, 0), _row(2, 2, 40, 0), _row(3, 3, 10, 0, month=2), _row(4, 4, 7, 0, origin="CLE")],
        [_row(5, 1, 60, 90), _row(5, 1, 60, 90), _row(6, 4, None, 90, origin="CLE")],   # CLE has no flight left
        [_row(7, 1, 99, 30), _row(8, 5, 16, 99, month=2)],                             # 7 is older than 5
    ]
    for i, rows in enumerate(reversed(deliveries) if reverse else deliveries):
        frame = spark.createDataFrame(rows, SCHEMA)
        frame.write.parquet(f"{tmp_path}/landing/{i}")
        start_corrected_stats(spark, f"{tmp_path}/landing", frame.schema, f"{tmp_path}/table", f"{tmp_path}/progress",
                              files_per_batch=100).awaitTermination()
    assert [tuple(r) for r in corrected_stats(spark, f"{tmp_path}/table").collect()] == [("JFK", 4, 3, 31.5)]
