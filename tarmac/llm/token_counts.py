"""Token counts of texts for a SentencePiece BPE model, without encoding most of them.

A model's vocabulary is examined once: if no piece carries a space mark behind
another character, nor a newline, then merges never cross from a word into the
white space after it, and a text's count is the sum over its segments. Every
vocabulary string that, encoded alone, gives one token is known to count one.
Only other segments go through the merges, once each while they are remembered.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import MEMO_ENTRIES, SEGMENT

SPACE_MARK = "▁"


class SegmentCounts(dict):
    """Tokens per segment; a segment that cannot be counted alone has None."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.separable = not any("\n" in p or SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        strings = [p.replace(SPACE_MARK, " ") for p in pieces if p[0] == SPACE_MARK and len(p) > 1]
        alone = self.processor.encode([s[1:] for s in strings], num_threads=1)
        self.whole = {s.encode(): 1 for s, ids in zip(strings, alone) if len(ids) == 1}
        super().__init__(self.whole)

    def __missing__(self, segment: bytes) -> int | None:
        if len(self) > len(self.whole) + MEMO_ENTRIES:
            self.clear()
            self.update(self.whole)
        text = segment.decode("utf-8", "replace")
        if text[-1] == SPACE_MARK:
            count = None
        elif text == " ":
            count = 1
        elif text[0] == " ":
            count = len(self.processor.encode(text[1:]))
        else:  # a newline: the model's own leading space mark stays a token by itself
            count = len(self.processor.encode(text)) - 1
        self[segment] = count
        return count

    def of(self, text: bytes) -> int:
        """Tokens of a whole text, as the library gives them for it."""
        if not text:
            return 0
        if self.separable:
            try:
                return sum(map(self.__getitem__, SEGMENT.findall(b" " + text)))
            except TypeError:
                pass
        return len(self.processor.encode(text.decode("utf-8", "replace")))


@lru_cache(1)
def shared_counts(model: bytes) -> SegmentCounts:
    """This process's counts, so that tasks after the first find them filled."""
    return SegmentCounts(model)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its token count.

    ``model_file`` is a SentencePiece BPE model that leaves white space as it is
    and puts a space before the text; it is read here and sent along with the
    tasks. Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (no begin or end
    tokens) and ``over_limit`` (more than ``limit``). A null text counts as an
    empty one, with no tokens. Other columns are ignored; repeated rows stay.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches):
        counts = shared_counts(model.value)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text")]
            tokens = [counts.of(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))
