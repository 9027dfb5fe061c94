"""Clean tables from the landed flight records of a data folder.

``dedupe_flight_records`` writes the records without exact re-deliveries.
``latest_flight_versions`` maintains a table with the latest version of each
flight: it loads the records in batches of increasing ``loaded_at`` and
merges each batch into the stored table. The table is partitioned by the
flight's year and month. Late corrections of a month are first merged into a
small table of changes beside it, and the month is rewritten only when they
have become many, so a few corrections don't cost a whole month each time.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.operators.versions import dedupe_records, latest_versions, merge_latest
from tarmac.plans.common import records
from tarmac.session import fresh_path
from tarmac.sources.tables import write_table

PARTITION_COLUMNS = ["year", "month"]

# A month is rewritten once its changes come to this share of its stored flights.
MOST_CHANGES = 0.25


def dedupe_flight_records(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the landed records without exact re-deliveries and return the table."""
    landed = records(spark, data_dir)
    path = out_path or fresh_path(spark, "deduped_records")
    written = write_table(dedupe_records(landed), path, mode=mode)
    return written.select(*landed.columns)


def _stored_table(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(table_path).select(*schema.names)
    except AnalysisException:
        return None


def _progress_path(table_path: str) -> str:
    return f"{table_path}/_merged_batches"


def merged_through(spark: SparkSession, table_path: str):
    """The start of the last load batch merged into the table, or None."""
    try:
        return spark.read.parquet(_progress_path(table_path)).agg(F.max("batch_start")).first()[0]
    except AnalysisException:
        return None


def _changes_path(table_path: str) -> str:
    return f"{table_path}/_changes"


def month_sizes(*tables: DataFrame | None) -> list[dict[tuple, int]]:
    """For each table its rows per (year, month): as many entries as it has calendar months."""
    sizes = [{} for _ in tables]
    months = [t.select(*PARTITION_COLUMNS, F.lit(i)) for i, t in enumerate(tables) if t is not None]
    if months:
        rows = reduce(DataFrame.union, months).toDF("year", "month", "i")
        for year, month, i, n in rows.groupBy("year", "month", "i").count().collect():
            sizes[i][year, month] = n
    return sizes


def _of_months(rows: DataFrame, months: Collection[tuple]) -> DataFrame:
    """The rows of these months; of a stored table only their partitions are read."""
    return rows.where(reduce(or_, [F.col("year").eqNullSafe(y) & F.col("month").eqNullSafe(m) for y, m in months],
                             F.lit(False)))


def _replace_months(rows: DataFrame, path: str) -> None:
    # Dynamic overwrite writes the new partitions to a staging folder and
    # swaps them in at commit, after every task has read the old files.
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def latest_flights(spark: SparkSession, table_path: str, schema: StructType, months: Collection[tuple]) -> DataFrame:
    """The latest version of each flight of these months: the stored rows with their changes."""
    stored = _of_months(_stored_table(spark, table_path, schema), months)
    changes = _stored_table(spark, _changes_path(table_path), schema)
    return stored if changes is None else merge_latest(stored, _of_months(changes, months))


def _drop_changes(changes: DataFrame, months: Collection[tuple], table_path: str) -> None:
    """Empty the changes of these months, which the table has by now.

    Overwriting can't leave a month without rows, so one stays; merging it again alters nothing.
    """
    _replace_months(_of_months(changes, months).dropDuplicates(PARTITION_COLUMNS), _changes_path(table_path))


def merge_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> None:
    """Merge one load batch into the latest-version table at ``table_path``.

    Months that are new, or of which much has changed, are rewritten. Rows of
    other months are merged into their changes; ``latest_flights`` reads both.
    Merging a batch twice gives the same flights as merging it once.
    """
    stored = _stored_table(spark, table_path, batch.schema)
    if stored is None:
        _replace_months(latest_versions(batch), table_path)
        return
    changes = _stored_table(spark, _changes_path(table_path), batch.schema)
    flights, changed, landed = month_sizes(stored, changes, batch)
    many = {m for m, n in landed.items() if n + changed.get(m, 0) >= MOST_CHANGES * flights.get(m, 0)}
    few = landed.keys() - many
    if few:
        earlier = None if changes is None else _of_months(changes, few)
        _replace_months(merge_latest(earlier, _of_months(batch, few)), _changes_path(table_path))
    if many:
        merged = many & changed.keys()
        newer = _of_months(batch, many)
        if merged:
            newer = newer.unionByName(_of_months(changes, merged))
        _replace_months(merge_latest(_of_months(stored, many), newer), table_path)
        if merged:
            _drop_changes(changes, merged, table_path)


def merge_changes(spark: SparkSession, table_path: str, schema: StructType) -> None:
    """Merge all changes kept beside the table into it."""
    changes = _stored_table(spark, _changes_path(table_path), schema)
    if changes is not None:
        months = month_sizes(changes)[0]
        _replace_months(latest_flights(spark, table_path, schema, months), table_path)
        _drop_changes(changes, months, table_path)


def latest_flight_versions(spark: SparkSession, data_dir: str, out_path: str | None = None,
                           batch_unit: str = "month") -> DataFrame:
    """Build the latest-version table by merging load batches in ``loaded_at`` order.

    Batches are the records loaded within one ``batch_unit`` (a
    ``date_trunc`` unit such as 'month' or 'week'); the driver lists the
    periods once. Changes still beside the table are merged into it at the end. After each merge the batch is appended to a progress log
    beside the table, so a rerun on the same ``out_path`` after a failure
    resumes with the last batch merged, whose period may have grown since.
    """
    landed = records(spark, data_dir)
    period = F.date_trunc(batch_unit, "loaded_at")
    length = F.expr(f"interval 1 {batch_unit}")
    periods = [r[0] for r in landed.select(period.alias("p")).distinct().orderBy("p").collect()]
    table_path = out_path or fresh_path(spark, "latest_flights")
    done = merged_through(spark, table_path)
    for start in periods:
        # The last merged period may have been landing still, so it is merged again.
        if done is not None and start < done:
            continue
        merge_batch(spark, table_path, landed.where(
            (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(start) + length)))
        (spark.createDataFrame([(start,)], "batch_start timestamp_ntz")
         .write.mode("append").parquet(_progress_path(table_path)))
    if not periods:
        return latest_versions(landed)
    merge_changes(spark, table_path, landed.schema)
    table = spark.read.parquet(table_path)
    return table.select(*[F.col(c).cast(landed.schema[c].dataType) for c in landed.columns])
