"""Departure-delay summaries by airport, route, carrier, month, weekday and hour.

Operators take typed flights (``tarmac.sources``) and return DataFrames. All
averages are plain means of ``dep_delay``; airport and route summaries include
early departures, while the single-airport breakdowns use only late
departures, so each of their values exceeds 15 minutes.

Every grouping here is a hash aggregate with a map-side partial step, so a
hub airport holding a large share of all flights is combined inside each task
before the shuffle and does not overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.columns import is_delayed, scheduled_hour
from tarmac.sources.records import is_valid_flight

HOURS = range(25)
# Columns with the minutes of arrival delay by cause.
CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]


def with_hour(flights: DataFrame) -> DataFrame:
    """Add the scheduled ``hour`` unless the flights already carry it."""
    if "hour" in flights.columns:
        return flights
    return flights.withColumn("hour", scheduled_hour("crs_dep_time"))


def with_delay_label(flights: DataFrame, threshold: int | None = None) -> DataFrame:
    """Add ``dep_delayed``: more than ``threshold`` minutes late (15 by default).

    Flights that already carry the label keep it unless a threshold is given.
    """
    if threshold is None:
        if "dep_delayed" in flights.columns:
            return flights
        return flights.withColumn("dep_delayed", is_delayed("dep_delay"))
    return flights.withColumn("dep_delayed", is_delayed("dep_delay", threshold))


def flights_from(flights: DataFrame, origin: str) -> DataFrame:
    """Flights leaving ``origin``; the code matches exactly, case and spaces included."""
    return flights.where(F.col("origin") == F.lit(origin))


def delayed_only(flights: DataFrame) -> DataFrame:
    """Flights that left more than 15 minutes late."""
    return flights.where(is_delayed("dep_delay"))


def origin_delay_stats(flights: DataFrame) -> DataFrame:
    """``origin, n_flights, avg_delay`` per origin airport."""
    return flights.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("dep_delay").alias("avg_delay"))


def route_delay_stats(flights: DataFrame) -> DataFrame:
    """``origin, dest, traffic, avg_distance, avg_delay`` per directed route."""
    return flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("traffic"),
        F.avg("distance").alias("avg_distance"),
        F.avg("dep_delay").alias("avg_delay"))


def exclusion_summary(records: DataFrame) -> DataFrame:
    """Landed rows per origin and why the delay analyses leave some out.

    The analyses use only rows whose thirteen flight fields are present, so
    cancelled and diverted flights vanish from every statistic. This counts,
    per origin, all landed rows, the valid ones, the cancelled, the diverted
    (not cancelled) and the remaining rows with a missing field.
    """
    valid = is_valid_flight()
    cancelled = F.col("cancelled") == 1
    diverted = (F.col("diverted") == 1) & ~cancelled
    return records.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(~valid & cancelled).alias("n_cancelled"),
        F.count_if(~valid & diverted).alias("n_diverted"),
        F.count_if(~valid & ~cancelled & ~diverted).alias("n_incomplete"))


def route_distance(routes: DataFrame) -> DataFrame:
    """Each route's mean distance cut toward zero to whole miles."""
    return routes.select("origin", "dest", F.col("avg_distance").cast("int").alias("distance"))


def route_distance_between(routes: DataFrame, origin: str, dest: str) -> DataFrame:
    """The whole-mile mean distance of one route (no row when it is not flown)."""
    return route_distance(routes.where((F.col("origin") == F.lit(origin))
                                       & (F.col("dest") == F.lit(dest))))


def _most_flights(flights: DataFrame, column: str, k: int, counted: str | None) -> list[str]:
    n = F.count(F.lit(1)) if counted is None else F.sum(counted)
    rows = flights.groupBy(column).agg(n.alias("n")).orderBy(F.desc("n"), F.asc(column)).limit(k)
    return [r[column] for r in rows.collect()]


def busiest_origin(flights: DataFrame, counted: str | None = None) -> str | None:
    """The origin with the most flights, ties broken by the smaller code.

    For a summary of flights, ``counted`` names its column of flight counts.
    """
    return next(iter(_most_flights(flights, "origin", 1, counted)), None)


def top_carriers(flights: DataFrame, k: int = 3, counted: str | None = None) -> list[str]:
    """The ``k`` carriers with the most flights, most first, ties by code.

    For a summary of flights, ``counted`` names its column of flight counts.
    """
    return _most_flights(flights, "carrier", k, counted)


def carrier_month_delay(flights: DataFrame, origin: str) -> DataFrame:
    """Mean delay of late departures from ``origin`` per carrier and month."""
    return (delayed_only(flights_from(flights, origin))
            .groupBy("carrier", "month")
            .agg(F.avg("dep_delay").alias("avg_delay")))


def weekday_hour_delay(flights: DataFrame, origin: str) -> DataFrame:
    """Mean delay of late departures from ``origin`` per weekday and scheduled hour.

    A null hour (scheduled time outside 0-9999) forms its own group.
    """
    return (delayed_only(with_hour(flights_from(flights, origin)))
            .groupBy("day_of_week", "hour")
            .agg(F.avg("dep_delay").alias("avg_delay")))


def carrier_month_delay_all_origins(flights: DataFrame) -> DataFrame:
    """Late-departure count and mean delay per origin, carrier and month."""
    return (delayed_only(flights)
            .groupBy("origin", "carrier", "month")
            .agg(F.count(F.lit(1)).alias("n_delayed"), F.avg("dep_delay").alias("avg_delay")))


def weekday_hour_delay_all_origins(flights: DataFrame) -> DataFrame:
    """Late-departure count and mean delay per origin, weekday and scheduled hour."""
    return (delayed_only(with_hour(flights))
            .groupBy("origin", "day_of_week", "hour")
            .agg(F.count(F.lit(1)).alias("n_delayed"), F.avg("dep_delay").alias("avg_delay")))


def hourly_carryover(flights: DataFrame) -> DataFrame:
    """How far one hour's mean departure delay carries over into the next, per origin.

    Each pair of consecutive scheduled hours with flights, within one day, weighs
    the same. ``avg_change`` is the mean rise from the earlier hour to the later,
    ``correlation`` that of the two means (null when either never varies). Origins
    without a pair have no row. A day's window holds at most one row per hour.
    """
    day = ["origin", "year", "month", "day_of_month"]
    hours = (with_hour(flights).where(F.col("hour").isNotNull())
             .groupBy(*day, "hour").agg(F.avg("dep_delay").alias("later")))
    before = F.lag(F.struct("hour", "later")).over(Window.partitionBy(*day).orderBy("hour"))
    pairs = (hours.withColumn("_before", before).where(F.col("_before.hour") == F.col("hour") - 1)
             .select("origin", F.col("_before.later").alias("earlier"), "later"))
    varies = (F.min("earlier") < F.max("earlier")) & (F.min("later") < F.max("later"))
    # ``corr`` would divide by zero for constant delays before ``varies`` is looked at.
    correlation = F.try_divide(F.covar_pop("earlier", "later"), F.stddev_pop("earlier") * F.stddev_pop("later"))
    return pairs.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.col("later") - F.col("earlier")).alias("avg_change"),
        F.when(varies, correlation).alias("correlation"))


def punctuality_report(flights: DataFrame) -> DataFrame:
    """Cancelled, diverted and late flights and delay minutes by cause, per origin and month.

    Takes landed records with one row per flight. Shares and means cover the
    flights with a departure delay and are null when there are none.
    """
    minutes = [F.coalesce(F.sum(cause), F.lit(0)).alias(cause.replace("_delay", "_minutes")) for cause in CAUSES]
    counts = flights.groupBy("origin", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_if(F.col("diverted") == 1).alias("n_diverted"),
        F.count("dep_delay").alias("n_departed"),
        F.count_if(is_delayed("dep_delay")).alias("n_delayed"),
        F.avg("dep_delay").alias("avg_delay"), *minutes)
    punctual = F.when(F.col("n_departed") > 0,
                      100 * (F.col("n_departed") - F.col("n_delayed")) / F.col("n_departed"))
    return counts.select("origin", "year", "month", "n_flights", "n_cancelled", "n_diverted", "n_departed",
                         "n_delayed", punctual.alias("punctual_pct"), "avg_delay", "carrier_minutes",
                         "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes")


def destinations(flights: DataFrame, origin: str) -> DataFrame:
    """Distinct destinations served from ``origin``, codes compared exactly."""
    return flights_from(flights, origin).select("dest").distinct()


def carrier_slots(carriers: Sequence[str | None], k: int = 3) -> list[str | None]:
    """Exactly ``k`` carrier slots; missing slots hold None, which matches no flight.

    More than ``k`` carriers are an error, since the cross-tab has no column for them.
    """
    listed = list(carriers)
    if len(listed) > k:
        raise ValueError(f"at most {k} carriers, got {len(listed)}")
    return listed + [None] * (k - len(listed))


def carrier_month_summary(flights: DataFrame) -> DataFrame:
    """``n_flights``, ``n_delayed`` and ``late_minutes`` per origin, carrier and month.

    ``late_minutes`` sums the delays of late departures, null when there are none.
    """
    late = is_delayed("dep_delay")
    return flights.groupBy("origin", "carrier", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(late).alias("n_delayed"),
        F.sum(F.when(late, F.col("dep_delay"))).alias("late_minutes"))


def carrier_month_pivot(summary: DataFrame, origin: str,
                        carriers: Sequence[str]) -> DataFrame:
    """A row per month of ``origin``'s late departures, a column per listed carrier.

    Takes the rows of ``carrier_month_summary``.

    ``carrier_i`` is the mean delay of the i-th listed carrier in that month,
    null when it had no late departure then. Months with only unlisted
    carriers still get a row. The cross-tab is one aggregation with a
    conditional mean per column, so its columns are fixed in advance.
    """
    late = flights_from(summary, origin).where("n_delayed > 0")

    def total(carrier: str | None, column: str) -> Column:
        return F.sum(F.when(F.col("carrier") == F.lit(carrier), F.col(column)))

    cells = [(total(c, "late_minutes") / total(c, "n_delayed")).alias(f"carrier_{i + 1}")
             for i, c in enumerate(carriers)]
    return late.groupBy("month").agg(*cells)


def hour_column(hour: int) -> str:
    return f"h{hour:02d}"


def weekday_hour_matrix(flights: DataFrame, origin: str,
                        hours: Sequence[int] = HOURS) -> DataFrame:
    """A row per weekday of ``origin``'s late departures, a column per scheduled hour.

    ``hNN`` is the mean delay in that weekday and hour, null when there is
    none; rows with a null hour feed no column but still give their weekday
    a row.
    """
    late = delayed_only(with_hour(flights_from(flights, origin)))
    cells = [F.avg(F.when(F.col("hour") == F.lit(h), F.col("dep_delay"))).alias(hour_column(h))
             for h in hours]
    return late.groupBy("day_of_week").agg(*cells)


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the first ``n`` in that order, repeatably."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def top_by(df: DataFrame, n: int, order: list) -> DataFrame:
    """First ``n`` rows in ``order`` with ``rank`` 1..n.

    The limit runs as a per-partition top-n and a final merge of at most
    ``n`` rows per partition, so ranking needs no global sort.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_delayed_routes(routes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routes with the highest mean delay, ties by origin then dest."""
    ranked = top_by(routes, n, [F.desc("avg_delay"), F.asc("origin"), F.asc("dest")])
    return ranked.select("rank", "origin", "dest", "traffic", "avg_delay")


def delay_quantiles(flights: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per origin.

    Each origin keeps a mergeable quantile sketch whose size depends on
    ``accuracy``, not on the number of flights; the rank error is about
    1 / ``accuracy`` of the origin's flights.
    """
    q = F.percentile_approx("dep_delay", [0.5, 0.9, 0.99], accuracy)
    return (flights.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("n_flights"), q.alias("_q"))
            .select("origin", "n_flights",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def daily_delay_sketches(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``origin``, ``date``, ``n_flights`` and a mergeable quantile ``sketch`` of the day's delays.

    A sketch keeps a few times ``accuracy`` values at most. Quantiles read from merged
    sketches stay within about 0.3% of the flights' ranks at the default, however many
    days are merged.
    """
    return (flights.groupBy("origin", F.make_date("year", "month", "day_of_month").alias("date"))
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.kll_sketch_agg_bigint(F.col("dep_delay").cast("long"), accuracy).alias("sketch")))


def period_quantiles(sketches: DataFrame, periods: Sequence[tuple[date, date]]) -> DataFrame:
    """Median, 90th and 99th percentile delay per period and origin, from daily sketches alone.

    ``periods`` are pairs of first and last date and may overlap.
    """
    days = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in periods])
    inside = F.filter(days, lambda p: (p["from_date"] <= F.col("date")) & (F.col("date") <= p["to_date"]))
    merged = (sketches.withColumn("period", F.explode(inside)).groupBy("period.from_date", "period.to_date", "origin")
              .agg(F.sum("n_flights").alias("n_flights"), F.kll_merge_agg_bigint("sketch").alias("sketch")))
    return merged.select("from_date", "to_date", "origin", "n_flights", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def destination_count_estimate(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct destinations per origin (HyperLogLog++)."""
    return (flights.groupBy("origin")
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.approx_count_distinct("dest", rsd).alias("n_dest_approx")))
