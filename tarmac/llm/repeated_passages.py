"""Remove passages that an earlier document already has, wherever they stand.

1. Each window of 50 words is named by one of the short phrases in it: that with the
   lowest hash, so equal windows choose the same phrase. Phrases that two documents
   chose are confirmed as recurring; all other text is unique and needs no further look.
2. The recurring phrases of a shard of documents are compiled into an Aho-Corasick
   automaton, and the documents are streamed through it, which finds each place of
   each phrase. A shard's automaton is as large as its texts require, however much
   text there is in all.
3. Neighbouring windows around one place of a phrase form a *piece*. Equal pieces are
   decided together: the smallest doc_id keeps its words. What is left, one piece of
   each kind, is compared window by window, since pieces can overlap in part.

Copies of a whole text are found first and take no part in this.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import mix, require_stable_hash
from tarmac.session import fresh_path, materialize
from tarmac.sources.tables import write_table

WINDOW = 50
PHRASE = 8
# Phrases that one automaton holds; a single document may have more.
SHARD_PHRASES = 20_000
NO_ID = (1 << 63) - 1


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:])


def phrase_names(words: list[bytes]) -> np.ndarray:
    """Hash of the phrase at each word of a text with at least as many words."""
    hashes = _hashes(words)
    last = len(hashes) - PHRASE + 1
    names = hashes[:last].copy()
    for k in range(1, PHRASE):
        names *= np.uint64(0x9E3779B97F4A7C15)
        names += hashes[k:last + k]
    return mix(names)


def chosen_phrases(names: np.ndarray, window: int) -> np.ndarray:
    """The phrase that each window chooses."""
    return _least(names, window - PHRASE + 1)


def _sketch(texts: DataFrame, window: int) -> DataFrame:
    """``doc``, ``part``, ``name`` of the whole text and its ``phrases``; long enough texts only."""
    def rows(batches):
        require_stable_hash()
        for batch in batches:
            at, names, phrases = [], [], []
            for k, text in enumerate(batch.column("text")):
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    at.append(k)
                    names.append(blake2b(b" ".join(words), digest_size=16).digest())
                    phrases.append(np.unique(chosen_phrases(phrase_names(words), window)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(at, pa.int32())), batch.column("part").take(pa.array(at, pa.int32())),
                 pa.array(names, pa.binary()), pa.array(phrases, pa.list_(pa.int64()))],
                ["doc", "part", "name", "phrases"])
    return texts.mapInArrow(rows, "doc long, part int, name binary, phrases array<long>")


def _automaton(shard: list[tuple[list[bytes], np.ndarray, np.ndarray]]) -> ahocorasick.Automaton:
    """Finds the recurring phrases of a shard's documents, given with the names of their phrases."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for words, names, recurring in shard:
        _, first = np.unique(names, return_index=True)
        for at in first[np.isin(names[first], recurring)]:
            phrase = b" %b " % b" ".join(words[at:at + PHRASE])
            automaton.add_word(phrase.decode("latin-1"), len(phrase))
    automaton.make_automaton()
    return automaton


def _located(automaton: ahocorasick.Automaton, words: list[bytes]) -> np.ndarray:
    """Numbers of the words at which a phrase of the automaton starts."""
    text = (b" %b " % b" ".join(words)).decode("latin-1")
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    found = np.array([end - length + 1 for end, length in automaton.iter(text)], np.int64)
    return np.searchsorted(starts, found)


def recurring_windows(shard: list[tuple[list[bytes], np.ndarray, np.ndarray]],
                      window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each document, the starts of windows whose chosen phrase recurs, and where pieces of these begin."""
    automaton = _automaton(shard)
    for words, names, _ in shard:
        recurs = np.full(len(names), np.uint64(2**64 - 1))
        at = _located(automaton, words)
        recurs[at] = names[at]
        chosen = chosen_phrases(names, window)
        starts = np.flatnonzero(chosen_phrases(recurs, window) == chosen)
        same = (np.diff(starts) == 1) & (chosen[starts[1:]] == chosen[starts[:-1]])
        yield starts, np.flatnonzero(np.concatenate([[True], ~same])[:len(starts)])


def _pieces(texts: DataFrame, window: int) -> DataFrame:
    """``doc``, ``part``, ``start``, ``name_a``, ``name_b`` of each piece, and ``a``, ``b`` of its windows.

    Two 64-bit numbers name a window, and their scrambled sums name the piece.
    """
    factors = np.random.default_rng(12).integers(0, 2**63, (2, window), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def found(shard, keys):
        for (words, _, _), (doc, part), (starts, begins) in zip(shard, keys, recurring_windows(shard, window)):
            if not len(starts):
                continue
            hashes, names = mix(_hashes(words)), np.empty((2, len(starts)), np.uint64)
            for at in range(0, len(starts), 10_000):
                inside = hashes[starts[at:at + 10_000, None] + np.arange(window)]
                names[:, at:at + 10_000] = [mix((inside * f).sum(axis=1)) for f in factors]
            offsets = pa.array([*begins, len(starts)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(begins), doc)), pa.array(np.full(len(begins), part, np.int32)),
                 pa.array(starts[begins].astype(np.int32)),
                 *(pa.array(np.add.reduceat(mix(n), begins).view(np.int64)) for n in names),
                 *(pa.ListArray.from_arrays(offsets, pa.array(n.view(np.int64))) for n in names)],
                ["doc", "part", "start", "name_a", "name_b", "a", "b"])

    def rows(batches):
        require_stable_hash()
        for batch in batches:
            shard, keys, held = [], [], 0
            for k in range(batch.num_rows):
                words = batch.column("text")[k].as_py().split()
                names = phrase_names(words)
                recurring = np.unique(chosen_phrases(names, window))[batch.column("recurring")[k].as_py()]
                shard.append((words, names, recurring))
                keys.append((batch.column("doc")[k].as_py(), batch.column("part")[k].as_py()))
                held += len(recurring)
                if held >= SHARD_PHRASES:
                    yield from found(shard, keys)
                    shard, keys, held = [], [], 0
            if shard:
                yield from found(shard, keys)
    return texts.mapInArrow(rows, "doc long, part int, start int, name_a long, name_b long, a array<long>, b array<long>")


def _firsts(rows: DataFrame, kind: str, *key: str) -> DataFrame:
    """``key`` and ``first`` doc of what several documents share, as a written table.

    Its size on disk tells the optimizer whether to send it to all tasks or to
    shuffle both sides of a join with it.
    """
    return write_table(rows.groupBy(*key).agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                       .where("first < last").drop("last"), fresh_path(rows.sparkSession, kind))


def _removals(texts: DataFrame, window: int) -> DataFrame:
    """``doc``, ``part`` and the ``spans`` of words to remove, in order; they may overlap."""
    spark = texts.sparkSession
    sketches = materialize(_sketch(texts, window))
    copies = write_table(
        sketches.select("name", "doc", "part").join(_firsts(sketches, "copied_texts", "name"), "name")
        .where("doc > first").select("doc", "part").distinct(), fresh_path(spark, "copies"))
    chosen = (sketches.join(copies, ["doc", "part"], "left_anti")
              .select("doc", "part", F.posexplode("phrases").alias("at", "phrase")))
    # A document chooses a phrase once, so a phrase that is counted twice recurs.
    phrases = write_table(chosen.groupBy("phrase").count().where("count > 1").select("phrase"),
                          fresh_path(spark, "recurring_phrases"))
    recurring = write_table(chosen.join(phrases, "phrase").groupBy("doc", "part")
                            .agg(F.sort_array(F.collect_set("at")).alias("recurring")), fresh_path(spark, "recurring"))
    # Sorted and merged at any size: broadcasting here would save little, and only for small tables.
    pieces = materialize(_pieces(texts.join(recurring.hint("merge"), ["doc", "part"]), window))
    judged = pieces.join(_firsts(pieces, "repeated_pieces", "name_a", "name_b"), ["name_a", "name_b"], "left")
    windows = (judged.where("first is null or doc = first")
               .select("doc", "part", "start", F.posexplode(F.arrays_zip("a", "b")).alias("k", "w"))
               .select("doc", "part", (F.col("start") + F.col("k")).alias("start"), "w.a", "w.b"))
    spans = (windows.join(_firsts(windows, "repeated_windows", "a", "b"), ["a", "b"]).where("doc > first")
             .select("doc", "part", "start", (F.col("start") + window).alias("end"))
             .unionByName(judged.where("doc > first").select(
                 "doc", "part", "start", (F.col("start") + F.size("a") - 1 + window).alias("end")))
             .unionByName(copies.select("doc", "part", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))))
    return write_table(spans.groupBy("doc", "part").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")),
                       fresh_path(spark, "repeated_passages"))


def without_spans(words: list[bytes], spans: list[dict]) -> list[bytes]:
    """``words`` without those from ``start`` up to ``end`` of each span; spans are sorted and may overlap."""
    kept, at = [], 0
    for span in spans:
        kept += words[at:span["start"]]
        at = max(at, span["end"])
    return kept + words[at:]


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the text that is left.

    A word is removed if it lies in a run of ``window`` words that also starts in a
    document with a smaller doc_id; runs are judged on the texts as given. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the other words joined by one
    space.

    Words lie between white space and are compared as they are. A null text has no
    words, and shorter texts keep theirs. Rows without a doc_id come after all others
    and, like rows that share a doc_id, take nothing from each other. Other columns
    are ignored; an empty table gives an empty result.
    """
    if window < PHRASE:
        raise ValueError(f"window must have at least {PHRASE} words")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.hash("text").alias("part"), F.col("text").cast("binary").alias("text"))
    removals = _removals(texts.drop("doc_id"), window)

    def rows(batches):
        for batch in batches:
            counts, removed, left = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or b"").split()
                kept = without_spans(words, spans.as_py() or [])
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                left.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary())], ["doc_id", "n_words", "n_removed", "text"])

    # The optimizer sends the removals to the texts while they are small, and else meets them by document.
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(removals, ["doc", "part"], "left").select("doc_id", "text", "spans")
            .mapInArrow(rows, f"doc_id {kind}, n_words long, n_removed long, text binary")
            .withColumn("text", F.col("text").cast("string")))
