"""Session construction and the shared working folder.

Jobs that write tables or models put them under the folder the cluster names
in ``spark.checkpoint.dir`` unless the caller passes an explicit path. That
folder is shared by all executors, so written tables survive the loss of any
single machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tarmac", **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins against small dimension tables
    become broadcast joins at run time and skewed shuffle partitions are split.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of DataFrames no longer referenced are removed by
        # Spark, so a long-lived application does not accumulate them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _use_as_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables, models and stream progress.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). When neither is set and Spark runs in local mode a
    fresh temporary folder is created and registered as the checkpoint
    directory; on a cluster an unset directory is an error, because a
    machine-local folder would not survive executor loss.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return _use_as_checkpoint_dir(spark, configured.rstrip("/"))
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tarmac-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by the cluster, "
        "or pass explicit output paths")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for small summaries that several whole-table statistics read, and
    for training rows that an iterative fit scans many times: the expensive
    plan below runs once, and the copy survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the shared folder for one written artefact."""
    return f"{shared_dir(spark)}/tarmac/{kind}/{uuid.uuid4().hex}"
