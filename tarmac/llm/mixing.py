"""Mix sources to target weights: how often each document enters a training mix.

Every source gets a share of the mix by its weight, up to a number of epochs over
itself; what it can't take goes to the others by their weights. A source's target
is met by complete epochs over all its documents first, then by a weighted sample
for the rest: each document draws an exponential key divided by its quality
(Efraimidis and Spirakis), and documents are taken in the order of their keys
until the words taken come nearest to the target. Documents are never cut.

No source is ever sorted as a whole: sizes are summed by ranges of the key, and
only the range in which the target falls is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text_measures import symbol_count, word_count
from tarmac.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
# Ranges into which the keys between a number and its double are divided.
RANGES_PER_OCTAVE = 256
# Bytes up to which a table with a row per source is sent to every executor.
MOST_SENT = 10 << 20


def text_quality(text: Column, size: Column) -> Column:
    """1 for texts without symbol junk, falling towards 0 with symbols per word."""
    return 1 / (1 + 10 * symbol_count(text) / F.greatest(size, F.lit(1)))


def sampling_key(seed: int, quality: Column, *identity: Column) -> Column:
    """Exponential variate over ``quality``, the same in every run for a row."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / F.lit(2.0**53)
    return -F.log(draw) / quality


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size``, ``target`` for rows of ``source``, ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn. Together the
    targets are ``total_share`` times all sizes. A source stops at ``max_epochs``
    times its size; sources are looked at from the one that stops first, so each
    sees what those before it left. The windows see one row per source.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    first_full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = first_full.rowsBetween(Window.unboundedPreceding, -1), first_full.rowsBetween(
        0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (total_share * F.col("all") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight").over(onward)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("all", F.sum("source_size").over(everything))
            .withColumn("level", level)
            .withColumn("open", F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")))
            # The first source that isn't full sets the level for all that follow it.
            .withColumn("level", F.first("open", ignorenulls=True).over(
                first_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target")))


def _range(key: Column) -> Column:
    """Number of the key's range; the ranges follow the order of the keys.

    Each range ends 0.3% above its start. Whatever the qualities in a source, no more
    than 0.1% of exponential keys is expected between two such numbers.
    """
    return F.floor(RANGES_PER_OCTAVE * F.log2(F.greatest(key, F.lit(1e-18)))).cast("int")


def per_source(rows: DataFrame) -> DataFrame:
    """``rows`` (one per source or language ``of``), to be sent to all executors if they are small.

    Documents then stay where they are, however many one source has. With more
    sources than that, both sides are shuffled and large sources split.
    """
    rows = materialize(rows)
    size = rows.agg(F.sum(F.coalesce(F.octet_length("of"), F.lit(0)) + 200)).first()[0] or 0
    return F.broadcast(rows) if size <= MOST_SENT else rows


def mixing_plan(keyed: DataFrame, **targets) -> DataFrame:
    """Per source: sizes, target, epochs, and the last ``order`` taken once more.

    ``keyed`` has ``source``, ``size`` and ``order`` (a struct that starts with the
    key and tells rows apart). ``last`` is null where only whole epochs are taken.
    """
    ranges = materialize(keyed.groupBy("source", _range(F.col("order.key")).alias("range"))
                         .agg(F.sum("size").alias("size")))
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(source_targets(sizes, **targets).withColumn("epochs", epochs.cast("int"))
                       .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    plan = plan.withColumnRenamed("source", "of")
    # A document is taken while its middle lies within the rest, so the total ends
    # up at most half a document away from the target.
    upto = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (ranges.withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
           .join(plan, F.col("source").eqNullSafe(F.col("of")))
           .where("rest > 0 and before < rest and before + size >= rest")
           .select("of", "range", "before", "rest"))
    inside = keyed.join(per_source(cut), F.col("source").eqNullSafe(F.col("of"))
                        & (_range(F.col("order.key")) == F.col("range")))
    running = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    taken = (inside.withColumn("middle", F.col("before") + F.sum("size").over(running) - F.col("size") / 2)
             .groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("order"))).alias("last"),
                                    F.first("range").alias("range")))
    return per_source(
        plan.join(taken.withColumnRenamed("source", "at"), F.col("of").eqNullSafe(F.col("at")), "left")
        .select("of", "source_size", "target", "epochs", "range", "last"))


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """``source``, ``size``, ``order`` for each row, with the row itself as ``doc``."""
    text = F.col("doc.text")
    order = F.struct(sampling_key(seed, text_quality(text, F.col("size")), F.col("doc.doc_id"), text).alias("key"),
                     F.col("doc.doc_id").alias("doc_id"), F.xxhash64(text).alias("text"))
    return (docs.select(F.struct("*").alias("doc")).withColumn("size", word_count(text))
            .select("doc", F.col("doc.source").alias("source"), "size", order.alias("order")))


def _copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    at, last = F.col("order"), F.col("last")
    once_more = F.when(F.col("range").isNull(), False).otherwise(
        (_range(at["key"]) < F.col("range")) | ((_range(at["key"]) == F.col("range"))
                                                & F.coalesce(at <= last, F.lit(False))))
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("epochs") + once_more.cast("int")))


def mixed_sizes(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``) with its part in the mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words the mix
    should take from its source) and ``taken`` (``size`` times the copies taken).

    A null text has size 0; a null source is a source. Rows that repeat draw the
    same key and are taken together. An empty table gives an empty result; other
    columns are ignored.
    """
    keyed = materialize(_keyed(docs.select("doc_id", "text", "source"), seed)
                        .select(F.col("doc.doc_id").alias("doc_id"), "source", "size", "order"))
    return (_copies(keyed, mixing_plan(keyed, **targets))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mix_sources(docs: DataFrame, seed: int = 1, **targets) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    keyed = _keyed(docs, seed)
    plan = mixing_plan(materialize(keyed.select("source", "size", "order")), **targets)
    return (_copies(keyed, plan).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*"))
