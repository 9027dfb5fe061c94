"""Ad hoc SQL over a flights view with bound parameters."""

from __future__ import annotations

from tarmac.operators import delays, sql
from tarmac.operators.model import category_index
from tarmac.sources.flight_text import ingest_flights
from tests.conftest import assert_same_rows
from tests.fixtures import FLIGHT_LINES, line_rows


def _flights(spark):
    lines = spark.createDataFrame(line_rows(FLIGHT_LINES),
                                  "line_id bigint, source_file string, value string")
    return ingest_flights(lines)


def test_sql_equals_dataframe_operators(spark):
    flights = sql.sql_view(_flights(spark), "flights")
    by_sql = sql.run_sql(spark, sql.ORIGIN_DELAY_SQL)
    assert_same_rows(by_sql.collect(), delays.origin_delay_stats(flights).collect())
    one = sql.run_sql(spark, sql.CARRIER_MONTH_SQL, origin="JFK", threshold=15)
    assert_same_rows(one.collect(), delays.carrier_month_delay(flights, "JFK").collect())


def test_bound_origin_is_a_value_not_sql(spark):
    sql.sql_view(_flights(spark), "flights")
    # A made-up injection attempt: bound as a value it matches no airport code.
    hostile = "JFK' OR '1'='1"
    assert sql.run_sql(spark, sql.FLIGHTS_FROM_ORIGIN_SQL, origin=hostile).count() == 0
    assert sql.run_sql(spark, sql.FLIGHTS_FROM_ORIGIN_SQL, origin="JFK").count() == 5


def test_threshold_preview_and_origin_index(spark):
    flights = _flights(spark)
    labelled = delays.with_delay_label(flights, threshold=29)
    assert sorted(r["dep_delay"] for r in labelled.where("dep_delayed").collect()) == [30, 40, 60]
    first = delays.preview(flights, 2, ["dep_delay"]).collect()
    assert [r["dep_delay"] for r in first] == [-3, 0]
    index = {r["origin"]: r["origin_index"] for r in category_index(flights, "origin").collect()}
    assert index == {"JFK": 0, "CLE": 1, "LAX": 2}
