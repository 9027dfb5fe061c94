"""Jobs with a statement in plans/sql return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tarmac.plans import analysis, geography, ingest, records
from tarmac.plans import model as delay_model
from tests.conftest import duck

CASES = [
    ("origin_delay_stats", analysis.origin_delay_stats),
    ("route_delay_stats", analysis.route_delay_stats),
    ("route_delay_by_month", analysis.route_delay_by_month),
    ("flight_row_counts", analysis.flight_row_counts),
    ("carrier_month_delay", analysis.carrier_month_delay),
    ("weekday_hour_delay", analysis.weekday_hour_delay),
    ("origin_destinations", analysis.origin_destinations),
    ("carrier_month_pivot", analysis.carrier_month_pivot),
    ("weekday_hour_matrix", analysis.weekday_hour_matrix),
    ("delay_label", analysis.delay_label),
    ("scheduled_hour", analysis.scheduled_hour_of_flights),
    ("flights_from_origin", analysis.flights_from_origin),
    ("delayed_flights", analysis.delayed_flights),
    ("route_distance_lookup", analysis.route_distance_lookup),
    ("top_delayed_routes", analysis.top_delayed_routes),
    ("carrier_month_delay_all_origins", analysis.carrier_month_delay_all_origins),
    ("weekday_hour_delay_all_origins", analysis.weekday_hour_delay_all_origins),
    ("busy_airports", geography.busy_airports),
    ("airport_geo_join", geography.airport_geo_join),
    ("route_origin_geo_join", geography.route_origin_geo_join),
    ("route_geo_join", geography.route_geo_join),
    ("airport_join_drops", geography.airport_join_drops),
    ("duplicate_iata_codes", geography.duplicate_iata_codes),
    ("airport_delay_zscore", geography.airport_delay_zscore),
    ("airport_delay_score", geography.airport_delay_score),
    ("route_delay_score", geography.route_delay_score),
    ("airport_traffic_scale", geography.airport_traffic_scale),
    ("airport_severity_band", geography.airport_severity_band),
    ("route_severity_band", geography.route_severity_band),
    ("airport_map_points", geography.airport_map_points),
    ("route_map_segments", geography.route_map_segments),
    ("airport_delay_ranking", geography.airport_delay_ranking),
    ("airport_delay_map", geography.airport_delay_map),
    ("route_delay_map", geography.route_delay_map),
    ("read_airport_file", ingest.read_airport_file),
    ("ingest_flight_file", ingest.ingest_flight_file),
    ("profile_flight_file", ingest.profile_flight_file),
    ("split_flight_fields", ingest.split_flight_fields),
    ("drop_flight_headers", ingest.drop_flight_headers),
    ("parse_flight_fields", ingest.parse_flight_fields),
    ("drop_malformed_flights", ingest.drop_malformed_flights),
    ("ingest_reject_summary", ingest.ingest_reject_summary),
    ("carrier_month_chart", ingest.carrier_month_chart),
    ("weekday_hour_heatmap", ingest.weekday_hour_heatmap),
    ("destination_index", delay_model.destination_index),
    ("destination_one_hot", delay_model.destination_one_hot),
    ("delay_feature_vectors", delay_model.delay_feature_vectors),
    ("labeled_delay_examples", delay_model.labeled_delay_examples),
    ("delay_train_test_split", delay_model.delay_train_test_split),
    ("stored_model_confusion", delay_model.stored_model_confusion),
    ("destination_delay_rate", delay_model.destination_delay_rate),
    ("unscorable_requests", delay_model.unscorable_requests),
    ("dedupe_flight_records", records.dedupe_flight_records),
    ("latest_flight_versions", records.latest_flight_versions),
    ("record_exclusion_summary", analysis.record_exclusion_summary),
    ("hourly_delay_carryover", analysis.hourly_delay_carryover),
    ("airport_punctuality_report", analysis.airport_punctuality_report),
]


def test_delay_quantiles_are_within_rank_error(spark, sf0001):
    got = {r["origin"]: r for r in
           analysis.approx_delay_quantiles_by_origin(spark, sf0001).collect()}
    con = duck(sf0001)
    delays = {}
    for origin, delay in con.execute(
            "SELECT origin, dep_delay FROM flight_records WHERE year IS NOT NULL AND month IS NOT NULL"
            " AND day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND dep_time IS NOT NULL"
            " AND crs_dep_time IS NOT NULL AND arr_time IS NOT NULL AND crs_arr_time IS NOT NULL"
            " AND carrier IS NOT NULL AND dep_delay IS NOT NULL AND origin IS NOT NULL"
            " AND dest IS NOT NULL AND distance IS NOT NULL").fetchall():
        delays.setdefault(origin, []).append(delay)
    assert got.keys() == delays.keys()
    for origin, values in delays.items():
        values.sort()
        n = len(values)
        assert got[origin]["n_flights"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[origin][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (origin, col, v)
            lo, hi = (q - 0.01) * n, (q + 0.01) * n
            assert any(lo - 1 <= r <= hi + 1 for r in ranks), (origin, col, v, n)
