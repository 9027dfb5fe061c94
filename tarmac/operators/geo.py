"""Airport geography: directory joins, relative delay scores and map geometry.

The joins are inner equi-joins on the exact code: a flight code missing from
the directory drops its row, a null IATA never matches, and a code listed on
k directory lines yields k rows. The directory is never de-duplicated.

Summaries are joined to the directory *after* aggregation, so both join
sides are bounded by the number of airports or routes, never by the number
of flights. The optimizer picks the join from the sizes it finds.

Scores compare each row with a statistic of its whole table (mean, population
deviation, minimum and maximum). The statistic is a one-row aggregate used as
a scalar subquery: Spark computes it once and then evaluates every row
against a constant, with no window over the whole table and no join.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.columns import mercator_x, mercator_y, score_bucket, sigmoid

# Colour bands of the airport map and of the route map.
AIRPORT_BANDS = 20
ROUTE_BANDS = 30
# Random draws behind a score's interval.
DRAWS = 500
# Largest marker area on the airport map.
MARKER_SCALE = 4000.0
# Airports labelled on the map: more flights than this, less the exclusions.
LABEL_MIN_FLIGHTS = 60000
LABEL_EXCLUDE = ("HNL",)

_DIRECTORY_ATTRS = ["line_no", "airport_id", "name", "city", "country", "lat", "lng",
                    "alt", "utc_offset", "dst", "tz"]


def _directory(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("iata").isNotNull())


def airport_geo(origin_stats: DataFrame, airports: DataFrame) -> DataFrame:
    """Per-origin statistics with the attributes of every matching directory line."""
    d = _directory(airports).alias("a")
    s = origin_stats.alias("s")
    joined = s.join(d, F.col("s.origin") == F.col("a.iata"), "inner")
    return joined.select("s.origin", "s.n_flights", "s.avg_delay",
                         *[F.col(f"a.{c}") for c in _DIRECTORY_ATTRS])


def route_origin_geo(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Route statistics with the origin airport's line, name and coordinates."""
    d = _directory(airports).select(
        "iata", *[F.col(c).alias(f"origin_{c}") for c in ("line_no", "name", "lat", "lng")])
    joined = routes.join(d, routes["origin"] == d["iata"], "inner")
    return joined.select("origin", "dest", "traffic", "avg_distance", "avg_delay",
                         "origin_line_no", "origin_name", "origin_lat", "origin_lng")


def route_geo(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Routes with the coordinates of both ends; an unmatched end drops the route."""
    ends = _directory(airports).select("iata", "lat", "lng")
    o = ends.select(F.col("iata").alias("_o"), F.col("lat").alias("origin_lat"),
                    F.col("lng").alias("origin_lng"))
    d = ends.select(F.col("iata").alias("_d"), F.col("lat").alias("dest_lat"),
                    F.col("lng").alias("dest_lng"))
    joined = (routes.join(o, routes["origin"] == o["_o"], "inner")
              .join(d, F.col("dest") == d["_d"], "inner"))
    return joined.select("origin", "origin_lat", "origin_lng", "dest", "dest_lat", "dest_lng",
                         "avg_delay", "traffic")


def directory_lines_per_code(airports: DataFrame) -> DataFrame:
    """``iata, n_lines``: how many directory lines carry each non-null code.

    Joining a summary to this instead of the directory itself tells how many
    rows the directory join would give, without producing them.
    """
    counts = (airports.where(F.col("iata").isNotNull()).groupBy("iata")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    return counts


def airport_join_drops(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight codes, as origin or destination, that match no directory IATA code.

    One scan: each flight yields its two (code, role) pairs, which a single
    aggregate with a map-side partial step counts per code, so the anti-join
    sees one row per code rather than one per flight.
    """
    roles = flights.select(F.expr("stack(2, origin, 1, 0, dest, 0, 1) AS (code, o, d)"))
    per_code = roles.groupBy("code").agg(F.sum("o").cast("bigint").alias("n_as_origin"),
                                         F.sum("d").cast("bigint").alias("n_as_dest"))
    known = _directory(airports).select(F.col("iata").alias("code"))
    return per_code.join(known, "code", "left_anti")


def duplicate_iata_codes(airports: DataFrame) -> DataFrame:
    """IATA codes on two or more directory lines, with their line numbers in order.

    The directory is a fixed-size dimension, so the lists are short.
    """
    return (airports.where(F.col("iata").isNotNull())
            .groupBy("iata")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.array_sort(F.collect_list("line_no")).alias("line_nos"))
            .where(F.col("n_lines") >= 2))


def zscore(df: DataFrame, column: str, out: str = "z") -> DataFrame:
    """Add ``out`` = (x - mean) / population deviation over all rows of ``df``.

    Null when the deviation is zero (for example a single row).
    """
    stats = df.agg(F.struct(F.avg(column).alias("m"), F.stddev_pop(column).alias("s"))).scalar()
    mean, dev = stats.getField("m"), stats.getField("s")
    z = F.when(dev > 0, (F.col(column) - mean) / dev)
    return df.withColumn(out, z)


def delay_score(df: DataFrame, column: str = "avg_delay", out: str = "delay_score") -> DataFrame:
    """Add ``out``, the logistic of the z-score of ``column``: a relative index in (0, 1).

    It is unweighted by traffic and not a probability.
    """
    return zscore(df, column, "_z").withColumn(out, sigmoid("_z")).drop("_z")


def redrawn_delays(flights: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``origin, draw, avg_delay``: each origin's mean delay in random re-draws of the flights.

    In a draw every record counts as often as a Poisson number of mean 1 says, its
    copies alike. Such numbers of n records add up to one Poisson number of mean n, so
    flights are first counted by delay and the draws cost the same however many
    there are. An origin that a draw leaves without flights is missing there. The
    numbers follow from the origin's code and counts, not from the order of rows.
    """
    def redraw(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["dep_delay", "copies"])
        rng = np.random.default_rng(zlib.crc32(key[0].encode()))
        n, delay = np.zeros(draws), np.zeros(draws)
        for at in range(0, len(group), 1000):
            part = group.iloc[at:at + 1000]
            times = rng.poisson(part["n"].to_numpy()[:, None], (len(part), draws))
            times = times * part["copies"].to_numpy(float)[:, None]
            n += times.sum(axis=0)
            delay += (times * part["dep_delay"].to_numpy(float)[:, None]).sum(axis=0)
        drawn = np.flatnonzero(n)
        return pd.DataFrame({"origin": key[0], "draw": drawn, "avg_delay": delay[drawn] / n[drawn]})

    records = (flights.groupBy("record_id")
               .agg(F.min(F.struct("origin", "dep_delay")).alias("flight"), F.count(F.lit(1)).alias("copies")))
    counted = records.groupBy("flight.origin", "flight.dep_delay", "copies").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("origin").applyInPandas(redraw, "origin string, draw int, avg_delay double")


def score_intervals(redrawn: DataFrame, airports: DataFrame) -> DataFrame:
    """``origin, line_no, low, high``: where 95% of a mapped airport's redrawn delay scores lie.

    ``redrawn`` comes from ``redrawn_delays``. Every draw is scored by itself; it holds
    one row per mapped airport.
    """
    d = _directory(airports).select("iata", "line_no")
    mapped = redrawn.join(d, redrawn["origin"] == d["iata"])
    draw = Window.partitionBy("draw")
    mean, dev = F.avg("avg_delay").over(draw), F.stddev_pop("avg_delay").over(draw)
    scored = (mapped.withColumns({"_mean": mean, "_dev": dev})
              .withColumn("score", F.when(F.col("_dev") > 0, sigmoid(F.try_divide(F.col("avg_delay") - F.col("_mean"), F.col("_dev"))))))
    ends = F.percentile("score", F.array(F.lit(0.025), F.lit(0.975)))
    return (scored.groupBy("origin", "line_no").agg(ends.alias("ends"))
            .select("origin", "line_no", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")))


def traffic_scale(df: DataFrame, scale: float = MARKER_SCALE, column: str = "n_flights",
                  out: str = "marker_size") -> DataFrame:
    """Add ``out`` = n * scale / (max n - min n); null when all counts are equal.

    The minimum is not subtracted from n, so a marker can exceed ``scale``.
    """
    span = df.agg((F.max(column) - F.min(column)).alias("r")).select("r").scalar()
    return df.withColumn(out, F.when(span > 0, F.col(column) * F.lit(float(scale)) / span))


def severity_band(df: DataFrame, bands: int, score: str = "delay_score",
                  out: str = "band") -> DataFrame:
    """Add the colour band ``floor(score * bands)``."""
    return df.withColumn(out, score_bucket(score, bands))


def project_point(lat: str, lng: str, prefix: str = "") -> list[Column]:
    """Planar ``x`` and ``y`` of a coordinate pair on the delay maps."""
    return [mercator_x(lng).alias(f"{prefix}x"), mercator_y(lat).alias(f"{prefix}y")]


def label_flag(min_flights: float | Column = LABEL_MIN_FLIGHTS,
               exclude: Sequence[str] = LABEL_EXCLUDE) -> Column:
    """True for airports busy enough to be labelled on the map.

    ``min_flights`` is a number or a column expression such as a scalar
    subquery over the data.
    """
    flag = F.col("n_flights") > F.lit(min_flights)
    if exclude:
        flag = flag & ~F.col("origin").isin(*exclude)
    return flag


def busy_airports(airport_rows: DataFrame, min_flights: float | Column = LABEL_MIN_FLIGHTS,
                  exclude: Sequence[str] = LABEL_EXCLUDE) -> DataFrame:
    """Joined airports with more than ``min_flights`` flights, less ``exclude``."""
    return airport_rows.where(label_flag(min_flights, exclude))


def airport_map(airport_rows: DataFrame, min_flights: int = LABEL_MIN_FLIGHTS,
                exclude: Sequence[str] = LABEL_EXCLUDE) -> DataFrame:
    """Everything the airport delay map draws, one row per joined airport line."""
    scored = traffic_scale(severity_band(delay_score(airport_rows), AIRPORT_BANDS))
    return scored.select("origin", "line_no", "n_flights", "avg_delay", "lat", "lng",
                         "delay_score", "band", "marker_size",
                         *project_point("lat", "lng"),
                         label_flag(min_flights, exclude).alias("labeled"))


def route_map(route_rows: DataFrame) -> DataFrame:
    """Everything the route delay map draws, one row per joined route."""
    scored = severity_band(delay_score(route_rows), ROUTE_BANDS)
    return scored.select("origin", "dest", "traffic", "avg_delay", "delay_score", "band",
                         *project_point("origin_lat", "origin_lng", "origin_"),
                         *project_point("dest_lat", "dest_lng", "dest_"))
