"""Corpus jobs ``job(spark, data_dir)`` over the tables of a data folder.

``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url) are read whole.
Tokenizer definitions lie in ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import collocations
from tarmac.llm.clustering import cluster_vectors
from tarmac.llm.decontamination import contamination
from tarmac.llm.language import identify_languages
from tarmac.llm.mixing import mixed_sizes
from tarmac.llm.near_duplicates import near_duplicate_groups
from tarmac.llm.quality import quality_verdicts
from tarmac.llm.repeated_passages import without_repeated_passages
from tarmac.llm.sharding import balanced_shards
from tarmac.llm.token_counts import token_counts
from tarmac.llm.token_store import stored_documents, write_token_store
from tarmac.llm.toxicity import toxicity
from tarmac.llm.url_filter import judge_urls
from tarmac.session import fresh_path
from tarmac.sources.tables import read_table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make it contaminated."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def stored_token_index(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents into a store and return its index, read back from the files."""
    store = write_token_store(read_table(spark, data_dir, "documents"), out_path or fresh_path(spark, "token_store"),
                              tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir))
    return stored_documents(store)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"), tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources by weight takes of each document."""
    return mixed_sizes(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str, shingle_words: int = 4) -> DataFrame:
    """Near-duplicate group of each document, and the one of each group to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document in 16 contiguous shards of equal bytes."""
    return balanced_shards(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by path template."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations.phrase_collocations(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as passages of earlier ones, and a digest of the text that is left."""
    left = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding vector, and how tightly the clusters hold together."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
