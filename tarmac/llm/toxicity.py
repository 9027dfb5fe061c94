"""Toxicity by a chain of linear classifiers over the words and stems of a text.

The chain predicts one category after another; each model also sees the
probabilities of the categories before it. While training, those come from models
that haven't seen the document (out of fold), as they will in use. The last
category is toxicity itself, as labelled. The kinds of abuse before it are found in
the labelled documents, in any language: toxic ones with similar telling terms
form a kind.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tarmac.llm.decontamination import benchmark_words
from tarmac.session import materialize

# Kinds of abuse that precede toxicity in the chain.
KINDS = 3
TOXIC = "toxic"

# Labelled documents used at most, drawn by a hash of their ids.
SAMPLE = 20_000
# A term tells toxic documents apart if it is in at least this many documents, and in more
# toxic ones than its frequency would give, by at least this many standard deviations.
LEAST_DOCUMENTS, LEAST_EXCESS = 5, 4.0
# The most telling terms have a feature each; all further ones share some.
OWN_FEATURES, SHARED_FEATURES = 150, 50
# A word's first bytes stand for its stem, so that unseen endings are recognised.
STEMS = (5, 6)
FOLDS = 5
RIDGE = 1.0


def terms(text: bytes | None) -> set[bytes]:
    """Distinct lower-cased words of a text, and their stems, marked by a hyphen."""
    words = set(benchmark_words(text))
    return words.union(*({w[:n] + b"-" for w in words} for n in STEMS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = RIDGE, steps: int = 15) -> np.ndarray:
    """Logistic regression weights, bias last, by Newton steps with a ridge penalty."""
    x = _with_bias(features)
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - target) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass(frozen=True)
class ToxicityChain:
    categories: tuple[str, ...]
    words: dict[bytes, int]
    models: tuple[np.ndarray, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """One column per category; each feeds the models behind it."""
        for weights in self.models:
            features = np.column_stack([features, _sigmoid(_with_bias(features) @ weights)])
        return features[:, -len(self.models):]

    def features(self, texts: list[bytes | None]) -> np.ndarray:
        return np.array([term_features(self.words, terms(text)) for text in texts], float)


def term_features(words: dict[bytes, int], found: set[bytes]) -> np.ndarray:
    """Which features the terms ``found`` set; ``words`` has the feature of each telling term."""
    features = np.zeros(max(words.values(), default=-1) + 1, np.uint8)
    features[[words[w] for w in found if w in words]] = 1
    return features


def fit_chain(features: np.ndarray, targets: np.ndarray, folds: np.ndarray) -> tuple[np.ndarray, ...]:
    """A model per column of ``targets``, later ones trained with out-of-fold probabilities."""
    models = []
    for target in targets.T:
        models.append(fit_linear(features, target))
        earlier = np.zeros(len(features))
        for fold in np.unique(folds):
            seen = folds != fold
            if seen.any():
                earlier[~seen] = _sigmoid(_with_bias(features[~seen]) @ fit_linear(features[seen], target[seen]))
        features = np.column_stack([features, earlier])
    return tuple(models)


def group_by_terms(features: np.ndarray, groups: int, steps: int = 20) -> np.ndarray:
    """A 0/1 column per group of rows with similar terms (spherical k-means).

    Rows without a term are in no group. The first centre is the most typical row,
    each further one the row least like those before it.
    """
    member = np.zeros((len(features), groups))
    known = np.flatnonzero(features.any(axis=1))
    if not len(known) or not groups:
        return member
    rows = features[known] / np.linalg.norm(features[known], axis=1, keepdims=True)
    centres = rows[[(rows @ rows.mean(axis=0)).argmax()]]
    while len(centres) < groups:
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    member[known, nearest] = 1
    return member


def _labelled_words(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``doc_id``, ``toxic``, ``words`` (distinct) of at most ``sample`` labelled documents.

    A document labelled more than once is toxic if one of its labels says so.
    """
    drawn = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def rows(batches):
        for batch in batches:
            words = [sorted(terms(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(words, pa.list_(pa.binary()))],
                ["doc_id", "toxic", "words"])

    # The drawn labels are two numbers for each of at most ``sample`` documents.
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
            .mapInArrow(rows, "doc_id long, toxic int, words array<binary>"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, kinds: int = KINDS,
                 sample: int = SAMPLE) -> ToxicityChain:
    """Train on documents (``doc_id``, ``text``) labelled ``toxic`` 0 or 1 in ``labels``."""
    examples = materialize(_labelled_words(docs, labels, sample))
    n, n_toxic = examples.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    categories = (*(f"kind_{k + 1}" for k in range(kinds)), TOXIC)
    if not 0 < n_toxic < n:
        return ToxicityChain(categories, {}, ())
    # How far a word's toxic documents exceed what its frequency would give, in deviations.
    share = n_toxic / n
    excess = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    telling = (examples.select("toxic", F.explode("words").alias("word")).groupBy("word")
               .agg(F.count("toxic").alias("n"), F.sum("toxic").alias("bad"))
               .where((F.col("n") >= LEAST_DOCUMENTS) & (excess >= LEAST_EXCESS))
               .select("word", excess.alias("excess")))
    # Terms of a bounded number of documents, each in several of them.
    ranked = sorted(telling.collect(), key=lambda r: (-r["excess"], r["word"]))
    words = {bytes(r["word"]): k if k < OWN_FEATURES else OWN_FEATURES + k % SHARED_FEATURES
             for k, r in enumerate(ranked)}

    def encoded(batches):
        for batch in batches:
            rows = [term_features(words, set(found.as_py())).tobytes() for found in batch.column("words")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(rows, pa.binary())],
                                             ["doc_id", "toxic", "features"])

    rows = examples.mapInArrow(encoded, "doc_id long, toxic int, features binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["features"])))
    features = np.array([np.frombuffer(r["features"], np.uint8) for r in rows], float)
    toxic = np.array([r["toxic"] for r in rows], float)
    targets = np.column_stack([np.zeros((len(rows), kinds)), toxic])
    targets[toxic == 1, :kinds] = group_by_terms(features[toxic == 1], kinds)
    return ToxicityChain(categories, words, fit_chain(features, targets, np.arange(len(rows)) % FOLDS))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
             kinds: int = KINDS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its toxicity.

    Returns ``doc_id``, ``toxic`` (the last probability is at least ``threshold``),
    ``score`` (that probability) and the probabilities ``kind_1``, ... of the kinds of abuse
    found in the labelled documents.

    A null text has no words and is judged by the models' bias, as any text without
    a telling word. Without both toxic and other labelled documents nothing is
    learned and all scores are 0. Rows that repeat are judged alike; other columns
    are ignored; an empty table gives an empty result.
    """
    chain = fit_toxicity(docs, labels, kinds)
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def rows(batches):
        chain = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                scores = np.zeros((part.num_rows, len(chain.categories)))
                if chain.models:
                    features = np.vstack([chain.features([t.as_py()]) for t in part.column("text")])
                    scores = chain.probabilities(features)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores[:, -1] >= threshold), pa.array(scores[:, -1]),
                     *(pa.array(scores[:, k]) for k in range(len(chain.categories) - 1))],
                    ["doc_id", "toxic", "score", *chain.categories[:-1]])

    schema = StructType([docs.schema["doc_id"], StructField("toxic", BooleanType()), StructField("score", DoubleType()),
                         *(StructField(name, DoubleType()) for name in chain.categories[:-1])])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(rows, schema)
