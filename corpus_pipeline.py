"""Turn the raw documents of a folder into the token files of a training corpus.

The stages reject texts of low quality, keep one text of each group of near-duplicates, remove
documents that hold benchmark passages, mix the sources to their weights and write token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelpoints.llm import decontamination, mixing, order_minhash, quality, queries
from modelpoints.llm.staging import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.accepted(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return order_minhash.keep_one(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_benchmark(docs, queries.table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.take(docs, queries.mix_documents(docs))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return queries.write_document_tokens(docs)


STAGES = [
    ("quality", good_quality),
    ("near duplicates", distinct_texts),
    ("benchmark", free_of_benchmark),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder, storing each one's result."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
