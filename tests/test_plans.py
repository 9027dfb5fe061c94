"""Physical plans: no Python evaluation, pushed-down scans, broadcast dimension joins."""

from __future__ import annotations

from tarmac.plans import analysis, geography, ingest
from tarmac.plans import model as delay_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_analysis_plans(spark, sf0001):
    for job in (analysis.origin_delay_stats, analysis.weekday_hour_matrix,
                geography.airport_delay_map, geography.route_delay_map,
                ingest.parse_flight_fields, delay_model.stored_model_confusion):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_origin_filter_and_null_checks_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(analysis.carrier_month_delay(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(year)" in plan
    assert "EqualTo(origin," in plan
    assert "GreaterThan(dep_delay,15)" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(analysis.origin_delay_stats(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "tail_num" not in scan and "loaded_at" not in scan


def test_directory_is_broadcast_in_map_joins(spark, sf0001):
    for job in (geography.airport_geo_join, geography.route_geo_join):
        plan = _plan(job(spark, sf0001))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_whole_table_scores_use_a_scalar_subquery(spark, sf0001):
    plan = _plan(geography.airport_delay_score(spark, sf0001))
    assert "Subquery" in plan
    assert "Window" not in plan


def test_no_cartesian_products_or_python_in_any_summary_job(spark, sf0001):
    from tarmac.__main__ import jobs
    learned = {"delay_model_training", "delay_model_evaluation", "delay_predictions",
               "what_if_delay_scoring", "delay_models_per_origin", "per_origin_model_coefficients",
               "latest_flight_versions", "dedupe_flight_records", "ingest_flight_file"}
    checked = 0
    for name, job in sorted(jobs().items()):
        if name in learned:
            continue
        plan = _plan(job(spark, sf0001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
        checked += 1
    assert checked >= 40
