"""Benchmark decontamination: find and remove test passages in training text.

The benchmark's windows of 13 consecutive words form a hash set that is sent to
every executor. Training texts are scanned window by window against it, hits are
confirmed word for word, and contaminated documents, or just the passages, are
removed. Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing
A-Z. A benchmark item with fewer words, but at least one, is a single window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tarmac.llm.words import LOWER, mix
from tarmac.session import materialize

WINDOW = 13
# Benchmark words sent to the executors at once; a larger benchmark takes several scans.
INDEX_WORDS = 2_000_000

# Byte table: lower-cases A-Z and turns every byte outside words into a space.
_CLEAN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def benchmark_words(text: bytes | None) -> list[bytes]:
    return text.translate(_CLEAN).split() if text else []


class WindowIndex:
    """Windows of benchmark items: sorted hashes, and the words to confirm a hit with.

    Takes 16 bytes for each benchmark word and an entry for each distinct one.
    """

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.items: list[str] = []
        self.words: list[np.ndarray] = []
        self.n_words = 0
        # By length of the window: its hashes in order, and where each begins in ``words``.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def add(self, item: str, words: list[bytes]) -> None:
        if words:
            self.items.append(item)
            self.words.append(np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint32))
            self.n_words += len(words)

    def freeze(self) -> WindowIndex:
        """Sort the windows; call once all items are added."""
        lengths = np.array([len(w) for w in self.words])
        self.starts = np.cumsum(lengths) - lengths
        found = defaultdict(list)
        for start, words in zip(self.starts, self.words):
            length = min(self.window, len(words))
            hashes = self._hashes(words, length)
            found[length].append((hashes, np.arange(start, start + len(hashes), dtype=np.uint32)))
        for length, parts in found.items():
            hashes, places = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], places[order]
        self.words = np.concatenate(self.words)
        return self

    @staticmethod
    def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
        last = len(ids) - length + 1
        ids = ids.astype(np.uint64)
        total = ids[:last].copy()
        for k in range(1, length):
            total *= _MULTIPLIER
            total += ids[k:last + k]
        return mix(total)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items concerned."""
        hit, found = np.zeros(len(words) + 1, np.int64), set()
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words))
        for length, (known, places) in self.windows.items():
            if len(ids) < length:
                continue
            # A window with a word that no item has can't be one of theirs.
            unknown = np.concatenate([[0], np.cumsum(ids == 0)])
            at = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(at):
                continue
            hashes = self._hashes(ids, length)[at]
            first, last = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
            for start, low, high in zip(at[first < last], first[first < last], last[first < last]):
                same = [p for p in places[low:high] if np.array_equal(self.words[p:p + length], ids[start:start + length])]
                if same:
                    found.update(self.items[k] for k in np.searchsorted(self.starts, same, "right") - 1)
                    hit[start] += 1
                    hit[start + length] -= 1
        return np.cumsum(hit[:-1]) > 0, found


def window_indexes(benchmark: DataFrame, window: int = WINDOW,
                   index_words: int = INDEX_WORDS) -> Iterator[WindowIndex]:
    """Indexes over all items, each of about ``index_words`` words at most."""
    index = WindowIndex(window)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    for item, text in items.toLocalIterator():
        index.add(item or "", benchmark_words(bytes(text) if text else None))
        if index.n_words >= index_words:
            yield index.freeze()
            index = WindowIndex(window)
    if index.n_words:
        yield index.freeze()


def _runs(hit: np.ndarray) -> list[int]:
    """Start and end, by word number, of each run of hit words, one after another."""
    return np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()


def _scan(docs: DataFrame, index: WindowIndex | None) -> DataFrame:
    """Rows ``doc``, ``n_words``, ``spans``, ``items`` with this index's hits added."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def rows(batches):
        index = shared.value
        for batch in batches:
            counts, spans, items = [], [], []
            texts = batch.column("doc").field("text")
            for text, before, known in zip(texts, batch.column("spans").to_pylist(),
                                           batch.column("items").to_pylist()):
                words = benchmark_words(text.as_py())
                counts.append(len(words))
                if index is not None:
                    hit, found = index.find(words)
                    for start, end in zip(before[::2], before[1::2]):
                        hit[start:end] = True
                    before, known = _runs(hit), sorted(found.union(known))
                spans.append(before)
                items.append(known)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.string()))], ["doc", "n_words", "spans", "items"])

    schema = StructType([docs.schema["doc"], StructField("n_words", LongType()),
                         StructField("spans", ArrayType(IntegerType())),
                         StructField("items", ArrayType(StringType()))])
    return docs.select("doc", "spans", "items").mapInArrow(rows, schema)


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int, index_words: int) -> DataFrame:
    """``docs`` (column ``doc``) after a scan with every index of the benchmark."""
    found = docs.select("doc", F.expr("cast(array() as array<int>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    scanned = None
    for index in window_indexes(benchmark, window, index_words):
        scanned = _scan(found if scanned is None else scanned, index)
    return _scan(found, None) if scanned is None else scanned


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  index_words: int = INDEX_WORDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its benchmark hits.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``n_items`` (distinct items with an occurring window),
    ``items_sha256`` (of their ids, sorted as strings and joined by commas),
    ``contaminated`` (at least one word in 20 is hit), ``spans`` (start and end
    of each hit run, by word number) and ``items``.

    A null text has no words and is clean. Null benchmark texts have no windows;
    an item without an id counts under the empty string. Rows that repeat are
    judged each for itself. Columns other than those named are ignored.
    """
    texts = docs.select(F.struct("doc_id", F.col("text").cast("binary").alias("text")).alias("doc"))
    hits = F.expr("aggregate(spans, 0L, (n, at) -> at - n)")
    return (_scanned(texts, benchmark, window, index_words)
            .select("doc.doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "spans", "items")
            .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                    F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "spans", "items"))


def _without_spans(text: bytes, spans: list[int]) -> bytes:
    """``text`` with each run of hit words, from its first to its last byte, cut out."""
    places = [m.span() for m in _WORD.finditer(text.translate(LOWER))]
    kept, at = [], 0
    for start, end in zip(spans[::2], spans[1::2]):
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  window: int = WINDOW, index_words: int = INDEX_WORDS) -> DataFrame:
    """``docs`` without benchmark passages; its columns and other rows stay as they are.

    ``remove="documents"`` drops each document in which at least one word in 20
    lies in a benchmark window. ``remove="spans"`` keeps every document and cuts
    all hit words out of ``text``, again and again until no passage is left, also none
    that the words around a cut would form; a column ``n_chars``, if there, is counted
    anew. Null texts and rows that repeat are treated as by ``contamination``.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    rows = docs.select(F.struct("*").alias("doc"))
    binary = F.col("doc").withField("text", F.col("doc.text").cast("binary")).alias("doc")
    scanned = _scanned(rows.select(binary), benchmark, window, index_words)
    back = [F.col("doc").getField(c).cast(t).alias(c) for c, t in docs.dtypes]
    if remove == "documents":
        hits = F.expr("aggregate(spans, 0L, (n, at) -> at - n)")
        return scanned.where((hits == 0) | (20 * hits < F.col("n_words"))).select(*back)

    def cut(batches):
        for batch in batches:
            doc = batch.column("doc")
            texts = [t if not s else _without_spans(t, s) for t, s in
                     zip(doc.field("text").to_pylist(), batch.column("spans").to_pylist())]
            fields = [pa.array(texts, pa.binary()) if f.name == "text" else doc.field(f.name) for f in doc.type]
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(fields, fields=list(doc.type))], ["doc"])

    while True:
        scanned = materialize(scanned.select("doc", "spans"))
        if scanned.where("size(spans) > 0").isEmpty():
            break
        cleaned = scanned.mapInArrow(cut, StructType([scanned.schema["doc"]]))
        scanned = _scanned(cleaned, benchmark, window, index_words)
    cleaned = scanned.select(*back)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
