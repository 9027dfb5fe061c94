"""Contiguous shards of nearly equal bytes, from global prefix sums.

Documents are put in order by doc_id across partitions. Each partition's total
is added up once; the totals before a partition plus the running sum inside it
give every document's place among all bytes, and shards are cut at equal steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

SHARDS = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its shard and place in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1 for a separator),
    ``text_crc32``, ``law`` (always ``bytes``: sizes are as near equal as whole
    documents allow), ``shard`` (0 to ``shards`` - 1, ascending with doc_id),
    ``slot`` (from 0 without gaps) and ``grown_shard`` (null: under this law an
    added shard moves documents between all of them).

    A null text has no bytes. Rows without a doc_id come first; rows that repeat a
    doc_id lie next to each other. Other columns are ignored; an empty table gives
    an empty result. A document belongs to the shard in which its middle byte
    falls, so a shard may stay empty when one document is larger than a shard.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = materialize(sized.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = materialize(placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows")))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(Window.partitionBy(F.lit(0))).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("doc_id", "size", "text_crc32").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    dealt = materialize(
        placed.join(offsets, "part")
        .withColumn("shard", F.floor(middle * shards / F.col("all_bytes")).cast("int"))
        .withColumn("row", F.col("rows_before") + F.row_number().over(inside))
        .select("doc_id", "size", "text_crc32", "shard", "row"))
    firsts = dealt.groupBy("shard").agg(F.min("row").alias("first_row"))
    return dealt.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first_row")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
