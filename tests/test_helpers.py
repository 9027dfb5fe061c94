"""Partitioning and shared-folder helpers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.session import fresh_path, materialize, shared_dir
from tarmac.sources.tables import spread_over_cores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spread_only_when_under_partitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 100, numPartitions=1)
    assert spread_over_cores(one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, numPartitions=cores * 2)
    assert spread_over_cores(many).rdd.getNumPartitions() == cores * 2


def test_shared_dir_and_materialize(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root)
    df = spark.range(0, 10).withColumn("sq", F.col("id") * F.col("id"))
    copy = materialize(df)
    assert sorted(r["sq"] for r in copy.collect()) == [i * i for i in range(10)]
    assert "Range" not in _plan(copy)
