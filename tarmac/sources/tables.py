"""Reading and writing the named tables of a data folder.

A data folder holds one Parquet table per name, for example
``<folder>/flight_records.parquet``. The readers declare no schema of their
own: Parquet carries it, and column pruning and filter push-down reach the
scan because every operator downstream is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FLIGHT_LINES = "flight_lines"
FLIGHT_RECORDS = "flight_records"
AIRPORT_LINES = "airport_lines"
DELAY_REQUESTS = "delay_requests"
TRIP_REQUESTS = "trip_requests"
FLEET_RECORDS = "fleet_records"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core when it arrives in fewer splits than cores.

    Parsing raw text is CPU-bound; a small or unsplittable file would
    otherwise be parsed by one task while the other cores wait. Input that
    already has a split per core is left as it is, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` (1, 2, ...) to the rows of a text read, in file order.

    Each split's rows are counted (one small job returning one number per
    split); a split's offset is the count of the splits before it, and a row's
    place within its split comes from ``monotonically_increasing_id``, whose
    low 33 bits count rows within a partition. No row moves between tasks.
    """
    tagged = lines.select(F.spark_partition_id().alias("_split"),
                          F.monotonically_increasing_id().alias("_id"), "*")
    counts = sorted((r["_split"], r["n"]) for r in
                    tagged.groupBy("_split").agg(F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return lines.select(F.lit(None).cast("bigint").alias("line_no"), "*").limit(0)
    pairs, offset = [], 0
    for split, n in counts:
        pairs += [F.lit(split), F.lit(offset)]
        offset += n
    start = F.create_map(*pairs)[F.col("_split")]
    within = F.col("_id") - F.shiftleft(F.col("_split").cast("bigint"), 33)
    return tagged.select((start + within + 1).cast("bigint").alias("line_no"), *lines.columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the table back cuts the lineage: later steps start from the files,
    not from a recomputation of the plan that produced them.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
