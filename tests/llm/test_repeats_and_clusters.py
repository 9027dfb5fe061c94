"""Repeated passages, collocations and vector clusters against plain single-process versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm.clustering import cluster_vectors, lower_bounds, choose_pivots, pivot_distances, squared_distances
from tarmac.llm.collocations import phrase_collocations
from tarmac.llm.repeated_passages import without_repeated_passages


def _words(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def _without_repeats(docs: list[tuple[int | None, str | None]], window: int) -> Counter:
    order = lambda doc_id: 2**63 if doc_id is None else doc_id
    first: dict[tuple, int] = {}
    texts = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs]
    for doc_id, words in texts:
        for s in range(len(words) - window + 1):
            run = tuple(words[s:s + window])
            first[run] = min(first.get(run, 2**64), order(doc_id))
    result = Counter()
    for doc_id, words in texts:
        hit = set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s:s + window])] < order(doc_id):
                hit.update(range(s, s + window))
        left = " ".join(w for k, w in enumerate(words) if k not in hit)
        result[doc_id, len(words), len(hit), left] += 1
    return result


def test_repeated_passages_equal_a_plain_search(spark):
    passage, other = _words(1, 80), _words(2, 50)
    docs = [
        (5, " ".join(_words(3, 60) + passage + _words(4, 30))),
        (9, "\n".join(passage[3:70]) + " " + " ".join(_words(5, 20))),      # part of it, other white space
        (2, " ".join(passage[20:69])),                                       # one word short of a window
        (7, " ".join(other)), (8, " ".join(other)), (3, " ".join(other)),    # exact copies
        (11, " ".join(_words(6, 40) + other + passage + other)),             # side by side, twice in one text
        (12, " ".join(["again"] * 200)), (13, " ".join(["again"] * 120)), (14, "été " * 70),
        (20, None), (21, ""), (22, " \t\n"), (23, "short text"),
        (30, " ".join(passage)), (30, " ".join(passage)), (30, " ".join(other[:49] + ["x"])),   # repeated id
        (None, " ".join(passage)), (None, " ".join(_words(8, 90))), (None, " ".join(_words(8, 90))),
        (-4, " ".join(_words(9, 5000) + passage + _words(10, 5000))),
    ]
    docs += [(100 + k, " ".join(_words(50 + k, 30) + passage[k % 9:60 + k % 20])) for k in range(40)]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, first string, part int")
    got = without_repeated_passages(frame).collect()
    assert Counter(map(tuple, got)) == _without_repeats(docs, 50)


def test_repeated_passages_of_an_empty_table_and_short_windows(spark):
    schema = "doc_id int, text string"
    assert without_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    docs = [(k, " ".join(_words(k % 7, 40, 4))) for k in range(30)]
    got = without_repeated_passages(spark.createDataFrame(docs, schema), window=8).collect()
    assert Counter(map(tuple, got)) == _without_repeats(docs, 8)
    with pytest.raises(ValueError):
        without_repeated_passages(spark.createDataFrame(docs, schema), window=7)


def _collocations(docs, longest, least, top):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts, n, rows = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            longer = [b for q, b in candidates.items() if len(q) > len(p)
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if 100 * max(longer, default=0) < 50 * a:
                score, k = min((1_000_000 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_plain_counts(spark, longest):
    docs = [(" ".join(_words(k, 200, 12)).replace("w7", "w7,").replace("w3", "W3\t"), ("en", "de", None)[k % 3])
            for k in range(12)]
    docs += [(None, "en"), ("", "en"), ("...\n!", "fr"), ("na na na na " * 9, "de"), ("Été été " * 12, "fr"),
             ("word", "xx"), ("to be or not. " * 15, "und")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "text string, lang string, n int")
    got = phrase_collocations(frame, longest=longest, top=25).collect()
    assert sorted(map(tuple, got)) == _collocations(docs, longest, 10, 25)


def test_collocations_of_an_empty_table(spark):
    assert phrase_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def _clusters(vectors, k, steps, scale):
    kept = [(i, np.floor(np.array(v, float) * scale).astype(np.int64)) for i, v in vectors
            if v is not None and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    points, centres = np.array([v for _, v in kept]), np.array([v for _, v in start])
    for step in range(steps + 1):
        apart = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if step < steps:
            centres = np.array([points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any()
                                else centres[c] for c in range(len(centres))])
    distance = apart.min(axis=1)
    return sorted((i, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
                  for (i, _), c, d in zip(kept, nearest, distance))


def test_clusters_equal_plain_k_means(spark):
    draw = random.Random(5)
    vectors = [(i, [draw.choice([-1.0, -0.5, 0.0, 0.49, 1.0]) for _ in range(3)]) for i in range(300)]   # many ties
    vectors += [(400, None), (401, [1.0]), (402, [1.0, None, 2.0]), (403, [float("nan")] * 3), (404, [float("inf")] * 3),
                (405, []), (406, [7000.0, -1e5, 0.0])]
    frame = spark.createDataFrame([(*v, "c") for v in vectors], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(frame, clusters=7, dimensions=3).collect()
    assert sorted(map(tuple, got)) == _clusters(vectors, 7, 3, 64)


def test_clusters_of_few_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), dimensions=3).collect() == []
    same = [(i, [0.5, 0.5, 0.5]) for i in range(4)]
    got = cluster_vectors(spark.createDataFrame(same, schema), dimensions=3).collect()
    assert {(r["cluster"], r["distance"]) for r in got} == {(0, 0)} and len(got) == 4


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(3)
    points = draw.integers(-2000, 2000, (500, 8))
    centres, pivots = points[:20], choose_pivots(points[20:60])
    bounds = lower_bounds(pivot_distances(points, pivots), centres, pivots)
    real = np.array([squared_distances(points, c) for c in centres]).T
    assert (bounds <= real).all() and (bounds > 0.25 * real).mean() > 0.1
