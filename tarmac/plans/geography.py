"""Airport and route delay maps over a data folder.

The airport map places every origin that matches the airport directory,
sized by traffic and coloured by a relative delay score; the route map draws
every route whose two ends match. Summaries from the landed records feed the
single-step jobs; ``airport_delay_map`` and ``route_delay_map`` run the whole
chain from the raw flight and directory lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import delays, geo
from tarmac.plans.common import airports, line_flights, record_flights
from tarmac.session import materialize


def _airport_rows(spark: SparkSession, data_dir: str, scored: bool = False) -> DataFrame:
    """Origin statistics joined to the directory; checkpointed when they will be scored.

    Scores compare every row with whole-table statistics, each a scalar
    subquery over these rows. The rows are one per airport line, so writing
    them once keeps the flight scan and aggregation from running again for
    every statistic.
    """
    flights = record_flights(spark, data_dir)
    rows = geo.airport_geo(delays.origin_delay_stats(flights), airports(spark, data_dir))
    return materialize(rows) if scored else rows


def _route_rows(spark: SparkSession, data_dir: str, scored: bool = False) -> DataFrame:
    """Route statistics with both ends' coordinates; checkpointed when they will be scored."""
    flights = record_flights(spark, data_dir)
    rows = geo.route_geo(delays.route_delay_stats(flights), airports(spark, data_dir))
    return materialize(rows) if scored else rows


def airport_geo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-origin delay statistics with the airport directory's attributes."""
    return _airport_rows(spark, data_dir)


def route_origin_geo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route statistics with the origin airport's attributes."""
    flights = record_flights(spark, data_dir)
    return geo.route_origin_geo(delays.route_delay_stats(flights), airports(spark, data_dir))


def route_geo_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes with both ends' coordinates, delay and traffic."""
    return _route_rows(spark, data_dir)


def airport_join_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight airport codes the directory lacks, with their flights per role."""
    return geo.airport_join_drops(record_flights(spark, data_dir), airports(spark, data_dir))


def duplicate_iata_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """IATA codes listed on more than one directory line."""
    return geo.duplicate_iata_codes(airports(spark, data_dir))


def busy_airports(spark: SparkSession, data_dir: str, min_flights: float | None = None,
                  exclude: Sequence[str] = geo.LABEL_EXCLUDE,
                  min_share: float = 0.03) -> DataFrame:
    """Mapped airports busy enough to label.

    ``min_flights`` defaults to ``min_share`` of all valid flights, so the
    threshold follows the size of the data. The per-origin summary is
    checkpointed, and both the total and the join read it: one flight scan.
    """
    per_origin = materialize(delays.origin_delay_stats(record_flights(spark, data_dir)))
    if min_flights is None:
        min_flights = per_origin.agg(F.sum("n_flights") * F.lit(min_share)).scalar()
    rows = geo.airport_geo(per_origin, airports(spark, data_dir))
    rows = geo.busy_airports(rows, min_flights, exclude)
    return rows.select("origin", "line_no", "n_flights", "lat", "lng")


def airport_delay_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapped airport's mean delay standardised over all mapped airports."""
    return (geo.zscore(_airport_rows(spark, data_dir, scored=True), "avg_delay", "z")
            .select("origin", "line_no", "avg_delay", "z"))


def airport_delay_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative delay score of each mapped airport."""
    return (geo.delay_score(_airport_rows(spark, data_dir, scored=True))
            .select("origin", "line_no", "n_flights", "avg_delay", "delay_score"))


def airport_score_intervals(spark: SparkSession, data_dir: str, draws: int = geo.DRAWS) -> DataFrame:
    """Each mapped airport's delay score with the range in which it is certain to 95%.

    Airports with few flights have wide ranges: their colour on the map may be chance.
    """
    scores = airport_delay_score(spark, data_dir).select("origin", "line_no", "n_flights", "delay_score")
    redrawn = materialize(geo.redrawn_delays(record_flights(spark, data_dir), draws))
    ranges = geo.score_intervals(redrawn, airports(spark, data_dir))
    known = F.col("delay_score").isNotNull()
    return (scores.join(ranges, ["origin", "line_no"], "left")
            .withColumns({end: F.when(known, F.col(end)) for end in ("low", "high")}))


def route_delay_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative delay score of each mapped route."""
    return geo.delay_score(_route_rows(spark, data_dir, scored=True))


def airport_traffic_scale(spark: SparkSession, data_dir: str,
                          scale: float = geo.MARKER_SCALE) -> DataFrame:
    """Marker size of each mapped airport, proportional to its traffic."""
    return (geo.traffic_scale(_airport_rows(spark, data_dir, scored=True), scale)
            .select("origin", "line_no", "n_flights", "marker_size"))


def airport_severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-band colour of each mapped airport."""
    scored = geo.severity_band(geo.delay_score(_airport_rows(spark, data_dir, scored=True)),
                               geo.AIRPORT_BANDS)
    return scored.select("origin", "line_no", "delay_score", "band")


def route_severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-band colour of each mapped route."""
    scored = geo.severity_band(geo.delay_score(_route_rows(spark, data_dir, scored=True)),
                               geo.ROUTE_BANDS)
    return scored.select("origin", "dest", "avg_delay", "traffic", "delay_score", "band")


def airport_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar map position of each mapped airport."""
    rows = _airport_rows(spark, data_dir)
    return rows.select("origin", "line_no", "lat", "lng", *geo.project_point("lat", "lng"))


def route_map_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar map positions of both ends of each mapped route."""
    rows = _route_rows(spark, data_dir)
    return rows.select("origin", "dest",
                       *geo.project_point("origin_lat", "origin_lng", "origin_"),
                       *geo.project_point("dest_lat", "dest_lng", "dest_"))


def airport_delay_ranking(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most delayed mapped airports with their delay scores."""
    scored = geo.delay_score(_airport_rows(spark, data_dir, scored=True))
    ranked = delays.top_by(scored, n, [F.desc("avg_delay"), F.asc("origin"), F.asc("line_no")])
    return ranked.select("rank", "origin", "line_no", "n_flights", "avg_delay", "delay_score")


def airport_delay_map(spark: SparkSession, data_dir: str,
                      min_flights: int = geo.LABEL_MIN_FLIGHTS,
                      exclude: Sequence[str] = geo.LABEL_EXCLUDE) -> DataFrame:
    """The airport delay map from the raw flight lines and directory lines."""
    flights = line_flights(spark, data_dir)
    rows = geo.airport_geo(delays.origin_delay_stats(flights), airports(spark, data_dir))
    return geo.airport_map(materialize(rows), min_flights, exclude)


def route_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route delay map from the raw flight lines and directory lines."""
    flights = line_flights(spark, data_dir)
    rows = geo.route_geo(delays.route_delay_stats(flights), airports(spark, data_dir))
    return geo.route_map(materialize(rows))
