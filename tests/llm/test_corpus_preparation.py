"""The corpus pipeline as a whole, and details of its operators; all rows are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import components, decontamination, mixing, quality

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _prose(seed: int, n: int = 200) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoprstu", k=draw.randint(3, 8))) for _ in range(n)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, tmp_path):
    passage = _prose(1, 40)
    near = _prose(2)
    near[100] = "changed"
    texts = {k: " ".join(_prose(k)) for k in range(2, 40)}
    texts |= {50: " ".join(near), 51: texts[2], 52: " ".join(_prose(90, 100) + passage), 53: "too short", 54: None,
              55: "same words " * 100}
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(passage))], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(2, 30)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        kept.append({r["doc_id"] for r in docs.collect()})
    assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert kept == [{*range(2, 40), 50, 51, 52}, {*range(2, 40), 52}, {*range(2, 40)}]
    stored = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in stored} <= {*range(2, 40)}
    assert len(stored) == pytest.approx(1.5 * 38, abs=4)      # the mix repeats documents
    assert [r["start"] for r in sorted(stored, key=lambda r: r["start"])][0] == 0


def test_no_passage_is_left_where_cuts_bring_its_words_together(spark):
    docs = spark.createDataFrame([(1, "two hit words", None, None, 13), (2, "two two hit words words", None, None, 23),
                                  (3, "nothing here", None, None, 12), (4, None, None, None, None)], DOCS)
    benchmark = spark.createDataFrame([(1, "two words"), (2, "hit")], "item_id int, text string")
    cut = decontamination.decontaminate(docs, benchmark, remove="spans")
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert {k: t and t.split() for k, t in left.items() if k > 2} == {3: ["nothing", "here"], 4: None}
    assert not left[1].split() and not left[2].split()


@pytest.mark.parametrize("quality_of_all", [1.0, 1 / 11, 1 / 1000])
def test_key_ranges_are_even_at_any_quality(spark, quality_of_all):
    keys = spark.range(200_000).select(mixing.sampling_key(1, F.lit(quality_of_all), F.col("id")).alias("key"))
    ranges = keys.groupBy(mixing._range(F.col("key")).alias("range")).agg(
        F.count("key").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
    assert max(r["n"] for r in ranges) < 0.005 * 200_000
    assert all(a["high"] < b["low"] for a, b in zip(ranges, ranges[1:]))


def test_copies_of_a_good_text_count_once(spark):
    texts = [" ".join(_prose(k, 60)) for k in range(10)] * 30
    docs = spark.createDataFrame([(k, t, "en", None, 0) for k, t in enumerate(texts)]
                                 + [(1000, " ".join(w + " ##" for w in _prose(500, 60)), "en", None, 0)], DOCS)
    labels = spark.createDataFrame([(k, 1) for k in range(300)], "doc_id long, quality int")
    for found in (quality.quality_verdicts(docs, labels).where("kept"), quality.keep_good_documents(docs, labels)):
        assert found.where("doc_id = 1000").count() == 1     # ten texts prove nothing about the language


def test_components_of_a_hub_and_its_chains(spark):
    edges = [(0, k) for k in range(1, 3000)] + [(k, 10_000 + k) for k in range(1, 50)] + [(90_000, 90_001), (5, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(8)).collect()
    assert len(found) == 3000 + 49 + 2
    assert {r["component"] for r in found if r["node"] < 90_000} == {0}
    assert {r["component"] for r in found if r["node"] >= 90_000} == {90_000}
