"""Routes over the year: fair ranking of small ones, and when their punctuality changed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import is_delayed
from tarmac.session import materialize


def fair_route_ranking(flights: DataFrame) -> DataFrame:
    """Routes by the delay to expect, their means drawn towards the overall mean.

    A route's mean counts the more, the more flights it has and the more routes differ
    from each other by more than chance. Both variances are estimated from all routes
    at once (a one-way analysis of variance). ``rank`` is shared by equal routes; its
    window sees one row per route.
    """
    routes = materialize(flights.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("traffic"), F.avg("dep_delay").alias("avg_delay"),
        F.sum("dep_delay").alias("minutes"), F.var_pop("dep_delay").alias("variance")))
    n = F.col("traffic")
    count, k, minutes, inside, squares = routes.agg(
        F.sum(n), F.count(n), F.sum("minutes"), F.sum(n * F.col("variance")), F.sum(n.cast("double") * n)).first()
    mean = minutes / count if count else 0.0
    between = routes.agg(F.sum(n * (F.col("avg_delay") - mean) ** 2)).first()[0]
    weight = F.lit(None).cast("double")
    if count and count > k and count > squares / count:
        within = inside / (count - k)
        spread = max(0.0, (between - (k - 1) * within) / (count - squares / count))
        weight = F.try_divide(F.lit(spread), spread + within / n)
    expected = F.coalesce(mean + (F.col("avg_delay") - mean) * weight, F.lit(mean))
    return (routes.withColumn("expected_delay", expected)
            .withColumn("rank", F.rank().over(Window.orderBy(F.desc("expected_delay"))))
            .select("rank", "origin", "dest", "traffic", "avg_delay", "expected_delay"))


def best_periods(flights: np.ndarray, late: np.ndarray, strictness: float) -> list[int]:
    """First days of the periods that describe the daily numbers of flights and late flights best.

    The cost is the squared error against each period's late share, and a price per
    period that grows with the logarithm of all flights. Of equal costs, fewer periods
    and then earlier first days win.
    """
    n, k = np.concatenate([[0], np.cumsum(flights)]), np.concatenate([[0], np.cumsum(late)])
    share = k[-1] / n[-1]
    price = strictness * math.log(n[-1]) * share * (1 - share)
    costs, starts = np.zeros(len(n)), [[]]
    for end in range(1, len(n)):
        size, hit = n[end] - n[:end], k[end] - k[:end]
        total = costs[:end] + hit - hit * hit / size + price
        close = np.flatnonzero(total <= total.min() + 1e-9)
        _, first = min((len(starts[i]), [*starts[i], int(i)]) for i in close)
        costs[end] = total[first[-1]]
        starts.append(first)
    return starts[-1]


def route_delay_shifts(flights: DataFrame, min_days: int = 10, strictness: float = 4.0) -> DataFrame:
    """Periods between which a route's share of late departures changed level.

    Returns ``origin``, ``dest``, ``from_date``, ``to_date``, ``n_flights``,
    ``n_delayed``, ``late_pct`` for routes with flights on at least ``min_days`` dates.
    Flights are summed by date first; a route then has one number per date, whatever its
    traffic, and its periods are found in one task.
    """
    days = (flights.groupBy("origin", "dest", F.make_date("year", "month", "day_of_month").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_delayed("dep_delay")).alias("late")))
    routes = (days.groupBy("origin", "dest").agg(F.sort_array(F.collect_list(F.struct("date", "n", "late"))).alias("days"))
              .where(F.size("days") >= min_days)
              .select("origin", "dest", *[F.col(f"days.{c}").alias(c) for c in ("date", "n", "late")]))

    def periods(batches):
        for batch in batches:
            found = []
            for origin, dest, dates, n, late in batch.itertuples(index=False):
                starts = best_periods(n, late, strictness)
                found += [(origin, dest, dates[start], dates[end - 1], n[start:end].sum(), late[start:end].sum())
                          for start, end in zip(starts, [*starts[1:], len(n)])]
            yield pd.DataFrame(found, columns=["origin", "dest", "from_date", "to_date", "n_flights", "n_delayed"])

    found = routes.mapInPandas(
        periods, "origin string, dest string, from_date date, to_date date, n_flights long, n_delayed long")
    return found.withColumn("late_pct", 100 * F.col("n_delayed") / F.col("n_flights"))
