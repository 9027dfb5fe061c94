"""Flights in sequence: delays that aircraft carry along, and passengers' connections.

Clock times are hhmm numbers, 2400 being the end of the day. They become minutes on
one time line, so that flights can be compared across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import is_delayed
from tarmac.session import materialize

DAY = 24 * 60
TURNAROUND = 30
CHANGE = 45
# Minutes between a scheduled arrival and the scheduled departures that it can connect to.
EARLIEST, LATEST = 45, 240


def clock_minutes(hhmm: str) -> Column:
    """Minutes since midnight of an hhmm number."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def with_schedule(flights: DataFrame) -> DataFrame:
    """Add ``departs`` and ``arrives``, the scheduled times in minutes on one time line.

    A flight arrives at the first ``crs_arr_time`` on the clock at or after its
    scheduled departure.
    """
    midnight = F.datediff(F.make_date("year", "month", "day_of_month"), F.lit("1970-01-01").cast("date")) * DAY
    arrives = clock_minutes("crs_arr_time")
    next_day = F.when(arrives < clock_minutes("crs_dep_time"), DAY).otherwise(0)
    return (flights.withColumn("departs", midnight + clock_minutes("crs_dep_time"))
            .withColumn("arrives", midnight + arrives + next_day))


def delay_chains(legs: DataFrame, turnaround: int = TURNAROUND) -> DataFrame:
    """Where each late departure's delay began, following its aircraft back.

    ``legs`` has one row per flight (``leg_id``). The leg just before a leg of the same
    aircraft feeds it if it ended where that leg begins. ``inherited`` is the part of
    ``dep_delay`` that remains when the feeder's arrival leaves no more than
    ``turnaround`` minutes. Legs without an aircraft (null or ``0``) or without both
    delays are left out before anything is grouped, so none of them gathers in one
    task; what is left per window is one aircraft's year.
    """
    flown = legs.where("dep_delay is not null and arr_delay is not null and tail_num is not null and tail_num != '0'")
    timed = with_schedule(flown).select("leg_id", "tail_num", "origin", "dest", "dep_delay", "departs",
                                        (F.col("arrives") + F.col("arr_delay")).alias("landed"))
    in_order = Window.partitionBy("tail_num").orderBy("departs", "leg_id")
    before = F.lag(F.struct("dest", "landed")).over(in_order)
    lateness = F.least(F.col("before.landed") + turnaround - F.col("departs"), F.col("dep_delay"))
    inherited = F.when(F.col("before.dest") == F.col("origin"), F.greatest(lateness, F.lit(0))).otherwise(0)
    numbered = (timed.withColumn("before", before).withColumn("at", F.row_number().over(in_order))
                .withColumn("inherited", inherited.cast("int")))
    # Every leg behind a root that inherits something is fed by the leg just before it.
    root = F.last(F.when(F.col("inherited") == 0, F.struct("leg_id", "origin", "at")), ignorenulls=True).over(in_order)
    return (numbered.withColumn("root", root).where(is_delayed("dep_delay"))
            .select("leg_id", "tail_num", "origin", "dep_delay", "inherited", F.col("root.leg_id").alias("root_leg_id"),
                    F.col("root.origin").alias("root_origin"), (F.col("at") - F.col("root.at")).cast("int").alias("n_hops")))


def route_minutes(flights: DataFrame) -> DataFrame:
    """``origin``, ``dest``, ``minutes``: mean scheduled duration of routes that were flown, cut to whole minutes."""
    return (flights.where("cancelled = 0").groupBy("origin", "dest")
            .agg(F.avg("crs_elapsed_time").cast("int").alias("minutes")).where("minutes >= 1"))


def quickest_trips(routes: DataFrame, sources: DataFrame, change: int = CHANGE) -> DataFrame:
    """``origin``, ``dest``, ``n_legs``, ``minutes``, ``via`` of the quickest trip between airports.

    ``sources`` (``origin``) limits the airports to start from. Each pass adds one
    route to the trips that the last pass found or improved, and ends when none
    improves. Only the best trip per pair of airports is kept, so the table never
    exceeds the number of pairs, however many flights there are.
    """
    spark = routes.sparkSession
    routes = materialize(routes.select(F.col("origin").alias("stop"), F.col("dest").alias("next"), "minutes"))
    best = improved = materialize(
        routes.join(sources.select(F.col("origin").alias("stop")).distinct(), "stop", "left_semi")
        .select(F.col("stop").alias("origin"), F.col("next").alias("dest"),
                F.struct(F.col("minutes").cast("long").alias("minutes"), F.lit(1).alias("n_legs"),
                         F.expr("cast(array() as array<string>)").alias("via")).alias("trip")))
    while not improved.isEmpty():
        longer = (improved.join(routes, improved["dest"] == routes["stop"]).where("origin != next")
                  .groupBy("origin", F.col("next").alias("dest"))
                  .agg(F.min(F.struct((F.col("trip.minutes") + change + F.col("minutes")).alias("minutes"),
                                      (F.col("trip.n_legs") + 1).alias("n_legs"),
                                      F.array_append("trip.via", F.col("stop")).alias("via"))).alias("longer")))
        known = best.withColumnRenamed("trip", "known")
        improved = materialize(
            longer.join(known, ["origin", "dest"], "left")
            .where("known is null or struct(longer.minutes, longer.n_legs) < struct(known.minutes, known.n_legs)")
            .select("origin", "dest", F.col("longer").alias("trip")))
        best = materialize(best.join(improved, ["origin", "dest"], "left_anti").unionByName(improved))
    return best.select("origin", "dest", "trip.n_legs", "trip.minutes", "trip.via")


def trips_with_changes(requests: DataFrame, flights: DataFrame, change: int = CHANGE) -> DataFrame:
    """The quickest trip for each of ``requests`` (``request_id``, ``origin``, ``dest``) without a direct route.

    Requests without an origin, or that lead to it, are left out. Where no chain of
    routes leads to the destination, ``n_legs``, ``minutes`` and ``via`` are null.
    """
    routes = materialize(route_minutes(flights))
    open_requests = materialize(requests.where("origin != dest").select("request_id", "origin", "dest")
                                .join(routes, ["origin", "dest"], "left_anti"))
    trips = quickest_trips(routes, open_requests, change)
    return (open_requests.join(trips, ["origin", "dest"], "left")
            .select("request_id", "origin", "dest", "n_legs", "minutes", "via"))


def missed_connections(flights: DataFrame, min_change: int = 20, earliest: int = EARLIEST,
                       latest: int = LATEST) -> DataFrame:
    """How many connections from each inbound route are missed at its destination.

    A flight connects to those that are scheduled to leave its destination ``earliest``
    to ``latest`` minutes after its scheduled arrival, unless they go back to its
    origin. The connection is missed if fewer than ``min_change`` minutes remain.

    Departures meet arrivals by airport and a stretch of ``latest`` minutes, so an
    arrival looks at two stretches at most and a hub is spread over all its stretches.
    Pairs are counted as they are found; no list of them is written.
    """
    timed = with_schedule(flights.where("dep_delay is not null and arr_delay is not null"))
    inbound = (timed.select("origin", F.col("dest").alias("via"), "arrives",
                            (F.col("arrives") + F.col("arr_delay")).alias("landed"))
               .withColumn("stretch", F.explode(F.sequence(F.floor((F.col("arrives") + earliest) / latest),
                                                           F.floor((F.col("arrives") + latest) / latest)))))
    onward = timed.select(F.col("origin").alias("via"), F.col("dest").alias("to"), "departs",
                          (F.col("departs") + F.col("dep_delay")).alias("left"),
                          F.floor(F.col("departs") / latest).alias("stretch"))
    wait = F.col("departs") - F.col("arrives")
    return (inbound.join(onward, ["via", "stretch"]).where((wait >= earliest) & (wait <= latest) & (F.col("to") != F.col("origin")))
            .groupBy("origin", "via")
            .agg(F.count(F.lit(1)).alias("n_connections"),
                 F.count_if(F.col("left") - F.col("landed") < min_change).alias("n_missed"))
            .withColumn("missed_pct", 100 * F.col("n_missed") / F.col("n_connections")))
