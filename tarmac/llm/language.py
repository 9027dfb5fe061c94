"""Language of a text: averaged embeddings of hashed subwords and a linear softmax.

A text's byte runs of 2 to 4 letters, word edges included, are hashed into buckets.
Each bucket has an embedding; their mean goes through a linear softmax. Both are
trained by stochastic gradient descent on a bounded sample of labelled texts. On
texts kept out of that, a temperature makes the scores match how often they are
right, and a least score is set below which a prediction is not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import LOWER
from tarmac.session import materialize

UNKNOWN = "und"
BUCKET_BITS = 14
DIMENSIONS = 16
# Labelled texts of one language that are sampled for training, on average, and of all
# languages together, about 10 KB each on the driver.
TEXTS_PER_LANGUAGE, SAMPLED_TEXTS = 400, 20_000
# Languages that one model learns, the most frequent ones; more than are spoken.
MOST_LANGUAGES = 10_000
# Bytes handled at once in a long text.
PIECE = 1 << 20
# Share of accepted predictions that may be wrong.
ACCEPTED_ERROR = 0.01

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in LOWER)
_RUNS = (2, 3, 4)


def subword_buckets(text: bytes):
    """Bucket numbers of all subwords of a text, a piece at a time."""
    letters = b" " + text.translate(_LETTERS) + b" "
    for start in range(0, len(letters), PIECE):
        piece = np.frombuffer(letters[start:start + PIECE + _RUNS[-1] - 1], np.uint8).astype(np.uint32)
        total = piece
        for length in range(2, _RUNS[-1] + 1):
            total = total[:-1] * np.uint32(0x01000193) + piece[length - 1:]
            # Runs that begin in the next piece are left to it.
            yield ((total[:PIECE] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    if text.translate(_LETTERS).strip() == b"":
        return False
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def _shares(text: bytes) -> np.ndarray:
    counts = sum(np.bincount(b, minlength=1 << BUCKET_BITS) for b in subword_buckets(text))
    return (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray   # a row per bucket
    output: np.ndarray       # from a mean embedding to a logit per language
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, text: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.output)), 0
        for buckets in subword_buckets(text):
            total += self.embeddings[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) @ self.output + self.bias

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, score and whether the score suffices."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        scores = _softmax(self.logits(text)[None] / self.temperature)[0]
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), bool(scores[best] >= self.least_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    scores = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(buckets: list[np.ndarray], shares: list[np.ndarray], labels: list[str], epochs: int = 12,
          rate: float = 8.0, batch: int = 32, seed: int = 3) -> LanguageModel:
    """Fit on texts given as bucket numbers with their shares, every fifth for calibration."""
    languages = tuple(sorted(set(labels)))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1 << BUCKET_BITS, 1), np.float32), np.zeros((1, len(languages))),
                             np.zeros(len(languages)))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    target = np.searchsorted(languages, labels)
    order = rng.permutation(len(labels))
    kept_out, fitted = order[::5], np.delete(order, np.s_[::5])

    def dense(rows: np.ndarray) -> np.ndarray:
        texts = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
        for k, row in enumerate(rows):
            texts[k, buckets[row]] = shares[row]
        return texts

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(fitted)
        for start in range(0, len(fitted), batch):
            rows = fitted[start:start + batch]
            texts = dense(rows)
            mean = texts @ embeddings
            error = _softmax(mean @ output + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ output.T
            output -= step * mean.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            embeddings -= step * 20 * (texts.T @ back)
    if len(languages) <= DIMENSIONS:  # The same logits from fewer numbers a bucket.
        embeddings, output = embeddings @ output, np.eye(len(languages), dtype=np.float32)
    logits = np.concatenate([dense(kept_out[i:i + batch]) @ embeddings @ output + bias
                             for i in range(0, len(kept_out), batch)])
    return _calibrated(LanguageModel(languages, embeddings, output, bias), logits, target[kept_out])


def _calibrated(model: LanguageModel, logits: np.ndarray, target: np.ndarray) -> LanguageModel:
    """Set the temperature of least log loss, and the least score to accept."""
    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(target)), target] + 1e-12).mean()

    temperature = min(2.0 ** np.arange(-4, 4.5, 0.5), key=loss)
    scores = _softmax(logits / temperature)
    best = scores.max(axis=1)
    order = np.argsort(-best)
    errors = np.cumsum((scores.argmax(axis=1) != target)[order]) / np.arange(1, len(order) + 1)
    right = np.flatnonzero(errors <= ACCEPTED_ERROR)
    least = float(best[order[right[-1]]]) if len(right) else 1.0
    return replace(model, temperature=float(temperature), least_score=least)


def fit_language_model(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of ``docs`` (``doc_id``, ``text``, ``lang``); null languages are left out.

    About ``texts_per_language`` texts of each language are drawn by a hash of
    their id, fewer when all languages together would exceed ``SAMPLED_TEXTS``. Of more
    than ``MOST_LANGUAGES`` values of ``lang``, the most frequent are learned, equally
    frequent ones in code point order. Executors turn texts into bucket shares, of
    bounded size whatever a text's length; only those reach the driver.
    """
    labelled = (docs.where("lang is not null and doc_id is not null and text is not null")
                .select("doc_id", "text", "lang"))
    counts = materialize(labelled.groupBy("lang").agg(F.count("lang").alias("n"))
                         .orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES))
    languages = counts.count()
    if not languages:
        return train([], [], [])
    share = min(texts_per_language, SAMPLED_TEXTS / languages)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # At most one short row per language is sent to the executors.
    sample = (labelled.join(F.broadcast(counts), "lang").where(draw * F.col("n") < share)
              .select("doc_id", "lang", F.col("text").cast("binary").alias("text")))

    def features(batches):
        for batch in batches:
            found = [(i, lang, _shares(text)) for i, lang, text in zip(*(c.to_pylist() for c in batch.columns))
                     if has_letter(text)]
            places = [np.flatnonzero(s) for *_, s in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, *_ in found], batch.schema.field(0).type),
                 pa.array([lang for _, lang, _ in found], pa.string()),
                 pa.array([p.astype("<u2").tobytes() for p in places], pa.binary()),
                 pa.array([s[p].tobytes() for p, (*_, s) in zip(places, found)], pa.binary())],
                ["doc_id", "lang", "buckets", "shares"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(features, f"doc_id {id_type}, lang string, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], bytes(r["buckets"])))
    return train([np.frombuffer(r["buckets"], "<u2").astype(np.int64) for r in rows],
                 [np.frombuffer(r["shares"], np.float32) for r in rows], [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``accepted`` for every row, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            names, scores, accepted = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["doc_id", "lang_pred", "score", "accepted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, f"doc_id {id_type}, lang_pred string, score double, accepted boolean")


def identify_languages(docs: DataFrame, folds: int = 5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``) with its predicted language.

    Returns ``doc_id``, ``held_out`` (the id's text has a CRC-32 divisible by
    ``folds``: never learned from), ``lang_pred``, ``score`` and ``accepted`` (the
    score is high enough for about one error in 100).

    A null text, or one without a letter, is ``und`` with score 0, and so is every
    text when no language can be learned. With more than ``MOST_LANGUAGES`` (10,000)
    values of ``lang``, only the most frequent are learned and predicted; every row
    still gets a prediction. Rows that repeat are predicted alike.
    Other columns are ignored; an empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
