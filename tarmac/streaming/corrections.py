"""Per-origin delay figures in which each flight counts once, with its latest correction.

Every micro-batch is merged into a stored table with the latest version of each
flight. The figures of the months in the batch are then counted anew from the table, so a correction replaces what its flight
contributed before, even if it lands months later. Merging a batch twice, as after a
stop, or batches in another order gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.functions.columns import is_delayed
from tarmac.plans.records import PARTITION_COLUMNS, latest_flights, merge_batch, month_sizes
from tarmac.sources.records import FLIGHT_KEY

_COLUMNS = [*FLIGHT_KEY, "record_id", "loaded_at", "dep_delay"]


def _merge(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, flights_dir = batch.sparkSession, f"{table_dir}/flights"
        batch = batch.select(*_COLUMNS).persist()
        if not batch.isEmpty():
            merge_batch(spark, flights_dir, batch)
            (latest_flights(spark, flights_dir, batch.schema, month_sizes(batch)[0])
             .groupBy(*PARTITION_COLUMNS, "origin")
             .agg(F.count("dep_delay").alias("n_flights"), F.count_if(is_delayed("dep_delay")).alias("n_delayed"),
                  F.sum("dep_delay").alias("minutes"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*PARTITION_COLUMNS).parquet(f"{table_dir}/months"))
        batch.unpersist()
    return write


def start_corrected_stats(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the figures in ``table_dir`` current as records land in sub-folders of ``landing_dir``."""
    landed = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing_dir}/*")
    writer = landed.writeStream.foreachBatch(_merge(table_dir)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def corrected_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """``origin``, ``n_flights``, ``n_delayed``, ``avg_delay`` of flights with a departure delay."""
    return (spark.read.parquet(f"{table_dir}/months").groupBy("origin")
            .agg(F.sum("n_flights").alias("n_flights"), F.sum("n_delayed").alias("n_delayed"),
                 F.sum("minutes").alias("minutes"))
            .where("n_flights > 0")
            .select("origin", "n_flights", "n_delayed", (F.col("minutes") / F.col("n_flights")).alias("avg_delay")))
