"""Continuous ingest of raw flight lines as monthly files arrive.

Deliveries land in a folder as Parquet files of raw lines
``(line_id, source_file, value)``, one sub-folder per delivery. A
Structured Streaming query picks them up in arrival order, parses them with
the batch ingest rules and appends the typed flights to a table.

Exactly once, across stops and restarts:

* the file source records which deliveries each micro-batch read in the
  checkpoint, so a restart neither skips nor re-reads a delivery;
* each micro-batch writes its rows to its own folder named by the batch id,
  replacing what is there, so a batch that is replayed after a failure
  overwrites its earlier partial output instead of adding to it.

The header is the line with the smallest ``line_id`` among all files present when
the first micro-batch runs, in whatever order they are read. That batch stores it
beside the table; later batches and restarts read it from there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.flight_text import INGESTED_COLUMNS, header_line, ingest_flights

LINE_SCHEMA = "line_id bigint, source_file string, value string"


def _header_path(table_dir: str) -> str:
    return f"{table_dir}/header"


def stored_header(spark: SparkSession, table_dir: str) -> str | None:
    """The header saved by an earlier micro-batch, or None before the first one."""
    try:
        row = spark.read.parquet(_header_path(table_dir)).first()
    except AnalysisException:
        return None
    return None if row is None else row["value"]


def _landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(f"{landing_dir}/*")


def _write_batch(landing_dir: str, table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        header = stored_header(spark, table_dir)
        if header is None:
            header = header_line(_landed_lines(spark, landing_dir))
            if header is None:
                return
            (spark.createDataFrame([(header,)], "value string")
             .write.mode("overwrite").parquet(_header_path(table_dir)))
        flights = ingest_flights(batch, header).select(*INGESTED_COLUMNS)
        flights.write.mode("overwrite").parquet(f"{table_dir}/data/batch_id={batch_id}")
    return write


def start_flight_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into ``table_dir``.

    With ``available_now`` the query processes every delivery present and
    stops; otherwise it keeps polling for new deliveries.
    """
    lines = (spark.readStream.schema(LINE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(f"{landing_dir}/*"))
    writer = (lines.writeStream.foreachBatch(_write_batch(landing_dir, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed flights appended so far."""
    return spark.read.parquet(f"{table_dir}/data").select(*INGESTED_COLUMNS)


def ingest_until_caught_up(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every delivery present, resuming from the checkpoint, and read the table."""
    query = start_flight_ingest(spark, landing_dir, table_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    return read_ingested(spark, table_dir)
