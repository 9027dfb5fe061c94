"""Tokenised corpus on disk: one wavelet matrix per shard, in compressed Parquet.

Documents lie in ascending doc_id order, each followed by an end id. A shard is
one row of the store: its documents' ids and token counts, and its tokens as a
wavelet matrix. Spark's own writer commits the files, so a lost executor leaves
no part behind, and the store may lie on any file system that Spark writes to.
"""

from __future__ import annotations

import codecs
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.wavelet import WaveletMatrix
from tarmac.llm.words import MEMO_ENTRIES

# Tokens after which a shard is closed, at the end of a document.
SHARD_TOKENS = 1_000_000
END_ID = 0

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "alphabet array<long>, zeros array<long>, ranks binary, planes binary")


# The split of byte-level BPE, over bytes: those above 0x7F are taken for letters.
PRETOKEN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z\x80-\xFF]+| ?[0-9]+"
                      rb"| ?[^\sA-Za-z0-9\x80-\xFF]+|\s+(?!\S)|\s+")

# Byte-level BPE writes printable Latin-1 bytes as themselves, others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARACTERS = "".join(chr(b if b in _PRINTABLE else 0x100 + _OTHERS.index(b)) for b in range(256))

_token_id = attrgetter("id")

# Kinds of bytes that the split tells apart; those up to _WHITE are white space.
_SPACE, _WHITE, _LETTER, _DIGIT, _OTHER, _APOSTROPHE = range(6)
_KINDS = bytes(_SPACE if b == 0x20 else _WHITE if 0x09 <= b <= 0x0D else _APOSTROPHE if b == 0x27
               else _DIGIT if 0x30 <= b <= 0x39
               else _LETTER if b > 0x7F or chr(b).isalpha() else _OTHER for b in range(256))

# Bytes of text after which the texts so far are encoded together.
TOGETHER_BYTES = 4 << 20


def segment_starts(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Places where a pre-token surely starts in the texts that ``data`` joins.

    A segment between two places is one pre-token, or a few around an apostrophe;
    it splits alike alone and in its text.
    """
    kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
    before, after = kinds[:-1], kinds[1:]
    starts = np.zeros(len(kinds), bool)
    # The last of several white characters stands apart, unless they end the text.
    starts[:-1] = (before <= _WHITE) & (after > _WHITE)
    starts[text_starts - 1] = False
    starts[1:] |= (before != after) & (before != _SPACE) & (before != _APOSTROPHE) & (after != _APOSTROPHE)
    starts[text_starts[text_starts < len(kinds)]] = True
    return np.flatnonzero(starts)


class ByteLevelEncoder(dict):
    """Ids of whole texts by a byte-level BPE definition, as packed uint32.

    Each pre-token is merged once and remembered, and looked up once for all its
    occurrences in texts that are encoded together. A text is encoded in one piece
    where the split over bytes may differ from the one over characters (a
    non-ASCII character that isn't a letter; such pre-tokens have None), or where
    the string of an added token occurs.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: bytes) -> bytes | None:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        ids = None
        if b"'" in piece and len(parts := PRETOKEN.findall(piece)) > 1:
            found = [self[p] for p in parts]
            ids = None if None in found else b"".join(found)
        elif piece.isascii() or piece.decode("utf-8", "replace").lstrip(" ").isalpha():
            merged = self.model.tokenize(codecs.charmap_decode(piece, "strict", BYTE_CHARACTERS)[0])
            ids = struct.pack(f"<{len(merged)}I", *map(_token_id, merged))
        self[piece] = ids
        return ids

    def whole(self, text: bytes) -> bytes:
        """The library's own encoding of the text."""
        encoded = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        return next(self.encode_each([text]))

    def encode_each(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        together, size = [], 0
        for text in texts:
            together.append(text)
            size += len(text)
            if size >= TOGETHER_BYTES:
                yield from self._encode_together(together)
                together, size = [], 0
        yield from self._encode_together(together)

    def _encode_together(self, texts: list[bytes]) -> Iterator[bytes]:
        data = b"".join(texts)
        if not data:
            yield from texts
            return
        bounds = np.cumsum([0, *map(len, texts)])
        starts = segment_starts(data, bounds[:-1])
        segments = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        known = pa.array([self[s] for s in segments.dictionary.to_numpy(zero_copy_only=False)], pa.large_binary())
        ids = known.take(segments.indices)
        firsts = np.searchsorted(starts, bounds)
        unsplit = set()
        if ids.null_count:
            unknown = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
            unsplit.update((np.searchsorted(firsts, unknown, side="right") - 1).tolist())
        packed = memoryview(ids.buffers()[2] or b"")
        ends = np.frombuffer(ids.buffers()[1], np.int64)[firsts].tolist()
        for k, text in enumerate(texts):
            if k in unsplit or any(a in text for a in self.added):
                yield self.whole(text)
            else:
                yield bytes(packed[ends[k]:ends[k + 1]])


@lru_cache(1)
def shared_encoder(definition: str) -> ByteLevelEncoder:
    """This process's encoder, so that tasks after the first find its memo filled."""
    return ByteLevelEncoder(definition)


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``) into a new store at ``path``.

    ``tokenizer_file`` is a definition of the tokenizers library with a byte-level
    BPE; it is read here and sent along with the tasks. A null text is an empty
    one: only its end id is stored. Rows without a doc_id come first; rows that
    repeat are stored each. Other columns are ignored. Returns the store's rows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def shards(batches):
        encoder, part, shard = shared_encoder(definition.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        ids, tokens, size = [], [], 0

        def closed():
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(tokens), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "n_tokens": matrix.length, "doc_ids": ids,
                "doc_tokens": [len(t) // 4 for t in tokens],
                "alphabet": matrix.alphabet.tolist(), "zeros": matrix.zeros.tolist(),
                "ranks": matrix.ranks.tobytes(), "planes": matrix.planes.tobytes()}], schema)

        for batch in batches:
            encoded = encoder.encode_each(text.as_py() or b"" for text in batch.column("text"))
            for doc_id, packed in zip(batch.column("doc_id"), encoded):
                ids.append(doc_id.as_py())
                tokens.append(packed + end)
                size += len(tokens[-1]) // 4
                if size >= shard_tokens:
                    yield closed()
                    ids, tokens, size, shard = [], [], 0, shard + 1
        if ids:
            yield closed()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                        ("doc_ids", longs), ("doc_tokens", longs), ("alphabet", longs), ("zeros", longs),
                        ("ranks", pa.binary()), ("planes", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)
    return read_token_store(docs.sparkSession, path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def _shard_starts(store: DataFrame) -> DataFrame:
    """``part``, ``shard``, ``shard_start``: tokens of all shards before it.

    The window sees one row per shard, not per document.
    """
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return store.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))


def stored_documents(store: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` of each stored document.

    ``start`` counts the tokens of all documents before it, ``n_tokens`` its own
    with the end id; ``ids_crc32`` covers its ids as little-endian 32-bit numbers.
    All are taken from the decoded shards.
    """
    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = _matrix(row).decode().astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                sums = [zlib.crc32(ids[s:e].tobytes()) for s, e in zip(starts, ends)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int32()), pa.array([row["shard"]] * n, pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["doc_tokens"], pa.int64()),
                     pa.array(sums, pa.int64())], ["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = store.mapInArrow(documents, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return (found.join(_shard_starts(store), ["part", "shard"])
            .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"))


def token_occurrences(store: DataFrame, token: int) -> DataFrame:
    """``position`` of every occurrence of an id, counted over the whole corpus."""
    def places(batches):
        for batch in batches:
            for row in batch.to_pylist():
                at = _matrix(row).occurrences(token)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(at), pa.int32()), pa.array([row["shard"]] * len(at), pa.int32()),
                     pa.array(at)], ["part", "shard", "place"])
    found = store.mapInArrow(places, "part int, shard int, place long")
    return found.join(_shard_starts(store), ["part", "shard"]).select(
        (F.col("place") + F.col("shard_start")).alias("position"))


def token_frequency(store: DataFrame, token: int) -> int:
    """How often an id occurs in the corpus, by one rank query per shard."""
    def counts(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_matrix(row).count(token) for row in batch.to_pylist()], pa.int64())], ["n"])
    return store.mapInArrow(counts, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix.from_bytes(row["n_tokens"], row["planes"], row["ranks"], row["zeros"], row["alphabet"])
