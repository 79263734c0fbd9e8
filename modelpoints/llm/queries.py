"""The operators applied to whole tables of a folder, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from modelpoints.llm import (
    archives,
    context_tree,
    decontamination,
    hard_negatives,
    language_id,
    mixing,
    order_minhash,
    periodic_runs,
    quality,
    retrieval_packing,
    sharding,
    token_files,
)
from modelpoints.llm.staging import stored
from modelpoints.llm.text import words
from modelpoints.session import run_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.with_verdict(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_by_size(table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating over the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), (rank % 3 + 1).cast("int"))
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The corpus mix: 150% of all words, at most two epochs of a source."""
    return mixing.mix(
        docs, F.size(words(F.col("text"))), source_weights(docs), budget_share=1.5, max_epochs=2
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    return mix_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies",
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the words and items that it shares with the benchmark."""
    found = decontamination.contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return order_minhash.duplicate_classes(table(spark, tables_dir, "documents")).select(
        "doc_id", "class_id", "class_size", "first"
    )


def write_document_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to ORC files and return the stored rows.

    ``tokenizer`` is a tokenizers file, by default word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, path, token_files.read_tokenizer(tokenizer), end_id=2)
    return token_files.read_tokens(spark, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids stand in the stored sequence, with their checksum."""
    return token_files.token_index(write_document_tokens(table(spark, tables_dir, "documents")))


def _fold(folds: int) -> Column:
    """Fold of a document by its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a tenth of the documents is held out of training."""
    docs = table(spark, tables_dir, "documents")
    return context_tree.score_texts(docs, train=_fold(10) != 0).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "n_bytes",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of training."""
    docs = table(spark, tables_dir, "documents")
    return language_id.identify(docs, train=_fold(5) != 0).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "lang_pred", "score"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """For every document its strongest run and digests of all runs and of the collapsed text.

    The strongest run holds its period most often; of equal ones the first, then the shortest
    period, stands.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.array_min(
        F.transform(
            "runs",
            lambda r: F.struct((-r.length / r.period).alias("rank"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")),
        )
    )
    return periodic_runs.periodic_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector's five best positives."""
    return hard_negatives.hard_negatives(vectors, anchor=F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their checksums.

    ``ranks`` is a byte-pair rank file, by default byte_bpe_50k.tiktoken in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = retrieval_packing.pack_by_retrieval(
        table(spark, tables_dir, "documents"), token_files.read_tokenizer(ranks)
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archive_report(spark: SparkSession, arc: str) -> DataFrame:
    """Convert the ARC files below ``arc`` to WARC, read these back, and report each page.

    The pages' responses carry their number in the header X-Page-Id; of equal payloads, the
    page with the largest number is kept. ``refers_to`` is that page for the others.
    """
    warc = run_dir(spark, "warc")
    page_id = archives.http_header(F.col("head"), "X-Page-Id").cast("long")
    archives.write_warc(archives.with_warc_fields(archives.read_arc(spark, arc), order=page_id), warc)
    revisit = F.col("record_type") == "revisit"
    full_length = archives.http_header(F.col("head"), "Content-Length").cast("long")
    records = archives.read_warc(spark, warc).select(
        page_id.alias("page_id"),
        F.when(revisit, full_length).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", "record_id", "refers_to",
    )
    records = stored(records, "archive-records")
    kept = records.join(records.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
    kept = kept.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"))
    return records.join(kept, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to")
    )
