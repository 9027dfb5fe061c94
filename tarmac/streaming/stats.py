"""Per-origin and per-route delay summaries kept current as records land.

Landed records arrive as Parquet deliveries in a folder, one sub-folder per
delivery, in ``loaded_at`` order. A streaming aggregation keeps the running
count and delay sum of every origin (or route) in Spark's state store, which
lives in the checkpoint folder; records that land months late simply update
their group. Each micro-batch writes the complete current summary as a new
version and then lists it as published; readers take the latest published
version, so they never meet a half-written table.

A restart resumes from the checkpoint: deliveries already counted are not
read again and no delivery is skipped. The state holds one row per origin
or route, however many records have landed, and the partial aggregation
before the state update combines a hub airport's rows within each task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac.operators.delays import origin_delay_stats, route_delay_stats
from tarmac.sources.records import valid_flights


def _publish_version(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{table_dir}/versions/{version}")
        (batch.sparkSession.range(1, numPartitions=1).select(F.lit(version).alias("version"))
         .write.mode("append").parquet(f"{table_dir}/published"))
    return write


def latest_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The summary that the stream published last."""
    version = spark.read.parquet(f"{table_dir}/published").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table_dir}/versions/{version}")


def start_summary_stream(spark: SparkSession, summary: Callable[[DataFrame], DataFrame],
                         landing_dir: str, schema: StructType, table_dir: str,
                         checkpoint_dir: str, files_per_batch: int = 1,
                         available_now: bool = True) -> StreamingQuery:
    """Start a stream that keeps ``summary(valid flights)`` current in ``table_dir``."""
    landed = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{landing_dir}/*"))
    result = summary(valid_flights(landed))
    writer = (result.writeStream.outputMode("complete")
              .foreachBatch(_publish_version(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_origin_stats(spark: SparkSession, landing_dir: str, schema: StructType,
                       table_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Keep ``origin, n_flights, avg_delay`` current as records land."""
    return start_summary_stream(spark, origin_delay_stats, landing_dir, schema, table_dir,
                                checkpoint_dir, **options)


def start_route_stats(spark: SparkSession, landing_dir: str, schema: StructType,
                      table_dir: str, checkpoint_dir: str, **options) -> StreamingQuery:
    """Keep ``origin, dest, traffic, avg_distance, avg_delay`` current as records land."""
    return start_summary_stream(spark, route_delay_stats, landing_dir, schema, table_dir,
                                checkpoint_dir, **options)


def run_until_caught_up(query: StreamingQuery, spark: SparkSession, table_dir: str) -> DataFrame:
    """Wait for an available-now query to finish and read its result table."""
    query.awaitTermination()
    return latest_summary(spark, table_dir)
