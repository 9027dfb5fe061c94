"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.decontamination import decontaminate
from tarmac.llm.jobs import BYTE_LEVEL_TOKENIZER, tokenizer_path
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near_duplicates import drop_near_duplicates
from tarmac.llm.quality import keep_good_documents
from tarmac.llm.token_store import stored_documents, write_token_store
from tarmac.session import fresh_path
from tarmac.sources.tables import read_table, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or their language's cutoff."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source meets its target."""
    return mix_sources(docs)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the mix as a token store; return its documents as read back from it."""
    store = write_token_store(docs, fresh_path(spark, "token_store"), tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return stored_documents(store)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_path(spark, name.replace(" ", "_")))
    return docs
