"""Record versioning: remove re-deliveries and keep the latest version of each flight.

Landed records arrive more than once. An exact re-delivery repeats a row
under its ``record_id``; a correction repeats the flight under a new
``record_id``, loaded later. Both reductions here are sort-based aggregates with
a map-side partial step, so even a key holding a large share of all rows is
combined inside each task before it is shuffled; no group is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import is_delayed

from tarmac.sources.records import FLIGHT_KEY


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id`` (copies under one id are identical)."""
    return records.dropDuplicates(["record_id"])


def latest_versions(records: DataFrame, key: list[str] = FLIGHT_KEY) -> DataFrame:
    """One row per flight: the record with the latest ``loaded_at``, ties by larger ``record_id``.

    The winner is the maximum of a struct that starts with ``loaded_at`` and
    ``record_id``; structs compare field by field, so the maximum is the
    latest version and the reduction is an ordinary partial aggregate.
    """
    rest = [c for c in records.columns if c not in key]
    order = ["loaded_at", "record_id"]
    payload = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])
    latest = records.groupBy(*key).agg(F.max(payload).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) if c in rest else F.col(c)
                           for c in records.columns])


def merge_latest(stored: DataFrame | None, batch: DataFrame,
                 key: list[str] = FLIGHT_KEY) -> DataFrame:
    """Merge a load batch into a stored latest-version table.

    The union of stored rows and the batch reduced to the latest version per
    flight equals the latest version over every batch loaded so far, in any
    grouping of the batches.
    """
    rows = batch if stored is None else stored.unionByName(batch.select(*stored.columns))
    return latest_versions(rows, key)


def delay_report_as_of(records: DataFrame, dates: Sequence[date], key: list[str] = FLIGHT_KEY) -> DataFrame:
    """Monthly delay figures per origin as known at the start of each of ``dates``.

    A version of a flight is valid from its landing until the next version lands. So
    each version adds its values on the first date after its landing and takes them
    back on the first after the next one's. These changes are summed per month and
    date, and only the sums are carried on to later dates.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(dates))])
    landed = F.col("loaded_at").cast("timestamp_ntz")
    known = F.size(F.filter(days, lambda d: d.cast("timestamp_ntz") <= landed))
    versions = (records.groupBy(*key, "loaded_at", "record_id")
                .agg(F.first("cancelled").alias("cancelled"), F.first("dep_delay").alias("dep_delay"))
                .withColumn("since", known))
    after = F.lead("since").over(Window.partitionBy(*key).orderBy("loaded_at", "record_id"))
    changes = (versions.withColumn("until", F.coalesce(after, F.size(days))).where("since < until")
               .select("*", F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")),
                                              F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
                       .alias("change")))
    sign = F.col("change.sign")
    measures = {"n_flights": sign, "n_cancelled": F.when(F.col("cancelled") == 1, sign).otherwise(0),
                "n_delayed": F.when(is_delayed("dep_delay"), sign).otherwise(0),
                "n_departed": F.when(F.col("dep_delay").isNotNull(), sign).otherwise(0),
                "minutes": F.coalesce(sign * F.col("dep_delay"), F.lit(0))}
    group = ["origin", "year", "month"]
    per_date = changes.groupBy(*group, F.col("change.at").alias("at")).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()])
    return (per_date.where(F.col("at") < F.size(days))
            .withColumn("as_of", F.explode(F.slice(days, F.col("at") + 1, F.size(days))))
            .groupBy("as_of", *group).agg(*[F.sum(name).alias(name) for name in measures]).where("n_flights > 0")
            .select("as_of", *group, "n_flights", "n_cancelled", "n_delayed",
                    F.when(F.col("n_departed") > 0, F.col("minutes") / F.col("n_departed")).alias("avg_delay")))
