"""Near-duplicate groups: MinHash candidates, Bayesian pruning, exact checks.

1. Every text becomes a set of word shingles, named by a 128-bit fingerprint.
   Equal sets are one *class* from here on, so copies are never paired.
2. MinHash bands put classes into buckets; each class is tied to the smallest
   class of its buckets. The connected parts of that graph are *clusters*: two
   classes that share any band are in the same cluster.
3. A cluster's shingle sets meet in one task. A large cluster is compared in
   blocks, two to a task, or bucket by bucket. There, signatures are compared in
   batches; a pair is dropped as soon as the posterior probability that its
   similarity reaches the threshold falls below ``miss``. Pairs that remain are
   checked on their full sets. Only the links that join parts are returned.
4. The connected components of those links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.words import mix, require_stable_hash, run_hashes, split_words
from tarmac.session import materialize

# 32 bands of 5 rows: a pair at similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
# Signature entries compared before the posterior is looked at again.
BATCH = 32
# Shingles that one block of a large cluster or bucket holds; each class counts as 100 more.
BLOCK_SHINGLES, CLASS_COST = 250_000, 100
# Bits of the map that spares most texts a shuffle: 8 MB however many documents there are.
MAP_BITS = 2**26


@lru_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
    return factors[:, None], rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty set of 64-bit shingle hashes."""
    factors, offsets = _permutations()
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    least = None
    for start in range(0, len(high), 1024):
        part = (high[None, start:start + 1024] * factors + offsets).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def _band_hashes(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(BANDS, ROWS).astype(np.uint64)
    value = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return value.view(np.int64)


def _fingerprint(shingles: np.ndarray) -> bytes:
    return blake2b(shingles.tobytes(), digest_size=16).digest()


@lru_cache(8)
def least_matches(similarity: float, miss: float) -> tuple[tuple[int, int], ...]:
    """(entries compared, matches needed to go on) after each batch.

    With a uniform prior, ``m`` matches in ``n`` entries leave a similarity of
    at least ``t`` the posterior probability P(Binomial(n + 1, t) <= m).
    """
    needed = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * similarity**m * (1 - similarity)**(n + 1 - m)
        needed.append((n, m))
    return tuple(needed)


def _links(sets: list[np.ndarray], similarity: float, miss: float) -> Iterator[tuple[int, int]]:
    """Links that join each connected part of ``sets``; at most one fewer than sets."""
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([signature(s) for s in sets])
    percent = round(similarity * 100)
    waiting = np.arange(len(sets))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            small, large = np.minimum(sizes[waiting], sizes[at]), np.maximum(sizes[waiting], sizes[at])
            near = waiting[100 * small >= percent * large]
            matches, start = np.zeros(len(near), np.int64), 0
            for n, needed in least_matches(similarity, miss):
                matches += (signatures[near, start:n] == signatures[at, start:n]).sum(axis=1)
                stay, start = matches >= needed, n
                near, matches = near[stay], matches[stay]
            if not len(near):
                continue
            shingles = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[at], shingles), sizes[at] - 1)
            starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
            shared = np.add.reduceat((sets[at][place] == shingles).astype(np.int64), starts)
            found = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            yield from ((at, i) for i in found)
            reached.extend(found)
            waiting = np.setdiff1d(waiting, found, assume_unique=True)


def _row_key(doc_id: str, text: str) -> Column:
    """The row's doc_id, or a hash of its text without one."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(F.col(text).cast("binary")))


def _bit(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(MAP_BITS))


def _bit_map(keys: DataFrame) -> DataFrame:
    """``number``, ``bits``: a bitmap in pieces of 4 KB with a bit set for each ``key``."""
    bit = _bit(F.col("key"))
    places = keys.select(F.bitmap_bucket_number(bit).alias("number"), F.bitmap_bit_position(bit).alias("place"))
    return materialize(places.repartition("number").groupBy("number")
                       .agg(F.bitmap_construct_agg("place").alias("bits")))


def _by_map(rows: DataFrame, key: Column, bit_map: DataFrame, how: str) -> DataFrame:
    """The rows whose ``key`` may be in the map (``left_semi``), or surely is not (``left_anti``)."""
    place = F.bitmap_bit_position(_bit(key))
    byte = F.conv(F.hex(F.substring(bit_map["bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bit_map), (F.bitmap_bucket_number(_bit(key)) == bit_map["number"]) & is_set, how)


def _sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``key``, ``n_shingles``, ``set_id`` and ``bands`` (both null for empty sets)."""
    def rows(batches):
        require_stable_hash()
        for batch in batches:
            counts, names, bands = [], [], []
            for text in batch.column("text"):
                shingles = run_hashes(split_words(text.as_py()), shingle_words)
                counts.append(len(shingles))
                names.append(_fingerprint(shingles) if len(shingles) else None)
                bands.append(_band_hashes(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "key", "n_shingles", "set_id", "bands"])
    texts = docs.select(F.col("doc_id").cast("long"), _row_key("doc_id", "text").alias("key"),
                        F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, key long, n_shingles long, set_id binary, bands array<long>")


def _classes(sketches: DataFrame) -> DataFrame:
    """One row per distinct shingle set, with the first row that has it."""
    return (sketches.where("set_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.coalesce(F.min("doc_id"), F.min("key")).alias("first_key"),
                 F.min("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))


def _clusters(classes: DataFrame) -> DataFrame:
    """``node`` (a class), ``component`` (its cluster) where classes share a band."""
    # The hubs and the join below read the same shuffle.
    buckets = classes.select("set_id", F.explode("bands").alias("bucket")).repartition("bucket")
    hubs = (buckets.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.count("set_id").alias("n"))
            .where("n > 1").select("bucket", "hub"))
    edges = buckets.join(hubs, "bucket").where("not set_id <=> hub").select("set_id", "hub").distinct()
    return connected_components(edges)


def _blocks(classes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each clustered class with the tasks (``part``, ``i``, ``j``) that compare it.

    A part is a whole cluster or, where that sends fewer sets, one bucket of a large
    cluster. Pages that share a template may all be connected although few pairs of
    them share a bucket; comparing buckets skips the other pairs.
    """
    count = F.ceil(F.sum("cost") / BLOCK_SHINGLES).cast("int").alias("blocks")
    sent = F.col("n") * F.greatest(F.col("blocks") - 1, F.lit(1))
    members = (clusters.join(classes, clusters["node"] == classes["set_id"])
               .select("set_id", "first_key", F.col("component").alias("cluster"),
                       (F.col("n_shingles") + CLASS_COST).alias("cost")))
    sizes = members.groupBy("cluster").agg(F.count("cost").alias("n"), count)
    members = materialize(members.join(sizes, "cluster").withColumn("sent", sent))
    shared = members.where("blocks > 2").drop("blocks").join(classes.select("set_id", "bands"), "set_id")
    shared = materialize(shared).withColumn("bucket", F.explode("bands"))
    # Buckets with the same classes are compared once.
    same = [F.bit_xor(F.xxhash64(F.lit(k), "set_id")).alias(f"same_{k}") for k in (1, 2)]
    buckets = materialize(
        shared.groupBy("cluster", "bucket").agg(F.count("cost").alias("n"), count, F.first("sent").alias("whole"), *same)
        .where("n > 1").groupBy("cluster", "n", "same_1", "same_2")
        .agg(F.min("bucket").alias("bucket"), F.first("blocks").alias("blocks"), F.first("whole").alias("whole")))
    split = buckets.groupBy("cluster").agg(F.sum(sent).alias("sent"), F.first("whole").alias("whole")).where("sent < whole")
    whole = (members.join(split, "cluster", "left_anti")
             .select("set_id", "first_key", F.col("cluster").alias("part"), "blocks"))
    by_bucket = (shared.select("set_id", "first_key", "bucket")
                 .join(buckets.join(split, "cluster", "left_semi").select("bucket", "blocks"), "bucket")
                 .select("set_id", "first_key", F.col("bucket").cast("string").cast("binary").alias("part"), "blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    return (whole.unionByName(by_bucket).withColumn("own", own)
            .select("set_id", "first_key", "part", "own", F.explode(other).alias("other"))
            .select("set_id", "first_key", "part", F.least("own", "other").alias("i"),
                    F.greatest("own", "other").alias("j")))


def _verified_links(docs: DataFrame, blocks: DataFrame, shingle_words: int, similarity: float,
                    miss: float) -> DataFrame:
    """``a``, ``b``: links between classes, confirmed on their full shingle sets."""
    def sets(batches):
        require_stable_hash()
        for batch in batches:
            found = [run_hashes(split_words(t.as_py()), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(_fingerprint, found), pa.binary()),
                 pa.array([s.tobytes() for s in found], pa.binary())], ["id", "found_id", "shingles"])

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        names = list(group["set_id"])
        found = _links([np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity, miss)
        return pd.DataFrame([(names[x], names[y]) for x, y in found], columns=["a", "b"])

    wanted = blocks.select(F.col("first_key").alias("id")).distinct()
    bit_map = _bit_map(wanted.select(F.col("id").alias("key")))

    def texts(rows: DataFrame) -> DataFrame:
        return (_by_map(rows, _row_key("doc_id", "text"), bit_map, "left_semi")
                .select(_row_key("doc_id", "text").alias("id"), F.col("text").cast("binary").alias("text"))
                .join(wanted, "id", "left_semi"))

    # Copies without a doc_id share their key; one of them is enough.
    members = texts(docs.where("doc_id is not null")).unionByName(
        texts(docs.where("doc_id is null")).distinct())
    members = members.mapInArrow(sets, "id long, found_id binary, shingles binary")
    met = blocks.join(members, (blocks["first_key"] == members["id"])
                      & (blocks["set_id"] == members["found_id"]))
    return (met.select("part", "i", "j", "set_id", "shingles").groupBy("part", "i", "j")
            .applyInPandas(verify, "a binary, b binary"))


def _judged(docs: DataFrame, shingle_words: int, similarity: float, miss: float) -> DataFrame:
    """The columns of ``near_duplicate_groups`` and the row's ``key``."""
    sketches = materialize(_sketch(docs, shingle_words))
    classes = materialize(_classes(sketches))
    blocks = materialize(_blocks(classes, _clusters(classes)))
    links = materialize(_verified_links(docs, blocks, shingle_words, similarity, miss))
    groups = connected_components(links)
    grouped = (classes.join(groups, classes["set_id"] == groups["node"], "left")
               .select("set_id", "first_id", "first_key", F.coalesce("component", "set_id").alias("component")))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"),
                                             F.min("first_key").alias("kept_key"))
    found = grouped.join(named, "component").select("set_id", "component_id", "kept_key")
    stands = F.col("doc_id").isNotNull() | F.col("kept_key").isNull() | (F.col("key") == F.col("kept_key"))
    return (sketches.join(found, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    "key", "kept_key")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) & stands).drop("kept_key"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                          miss: float = 1e-6) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of lower-cased words;
    a text with fewer words is one shingle), ``component_id`` (the smallest
    doc_id reachable over links of at least ``similarity``, a whole percentage)
    and ``kept`` (this is that document).

    Texts without words, and null texts, are linked with nothing and kept. Rows
    that repeat a doc_id are judged row by row. Rows without a doc_id are linked
    like others. A group in which no row has one has a null ``component_id``, and
    one of its texts is kept, in each row that has it. Other columns are ignored;
    an empty table gives an empty result.
    """
    return _judged(docs, shingle_words, similarity, miss).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group, columns unchanged.

    A row that repeats another's doc_id and text is dropped as well. A row without a
    doc_id stays only for a group in which no row has one.
    """
    judged = materialize(_judged(docs, shingle_words, similarity, 1e-6)
                         .select(F.col("key"), F.col("doc_id").isNull().alias("no_id"), "kept"))
    # Only texts whose key repeats or has a row to drop are shuffled, and once; the others stay as they are.
    doubtful = _bit_map(judged.groupBy("key").agg(F.count("key").alias("n"), F.bool_and("kept").alias("all_kept"))
                        .where("n > 1 or not all_kept"))
    key = _row_key("doc_id", "text")
    kept = judged.where("kept").select(F.col("key").alias("_key"), F.col("no_id").alias("_no_id")).distinct()
    checked = (_by_map(docs, key, doubtful, "left_semi")
               .select("*", key.alias("_key"), F.col("doc_id").isNull().alias("_no_id"))
               .join(kept, ["_key", "_no_id"], "left_semi")
               .dropDuplicates(["_key", "_no_id", "doc_id", "text"]).drop("_key", "_no_id"))
    return _by_map(docs, key, doubtful, "left_anti").union(checked)
