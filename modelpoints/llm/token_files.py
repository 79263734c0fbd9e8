"""Token ids in ORC files, in order of document ids.

The ids are arrays in integer run-length encoding. Row indexes and a Bloom filter on the
document id let a reader skip stripes, and stripes can be read in parallel.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from modelpoints.llm.staging import stored

# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
_ASCII_WORD = re.compile(r"([A-Za-z]+)([.,;:!?]?)")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text; it travels with the tasks, which need no access to the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Encodes whole texts to packed 32-bit ids, each distinct word once.

    Holds for tokenizers that break at blanks and drop them. If one also lower-cases and parts
    letters from punctuation, an English word goes straight to its merge rules, with or
    without a capital or a mark behind it.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(tokenizer)
        self.parts: dict[str, bytes] = {"": b""}
        ids = [e.ids for e in self.whole.encode_batch(["Probe,", "probe", ","], add_special_tokens=False)]
        self.plain = ids[0] == ids[1] + ids[2] and self._merge("probe") == _packed(ids[1])

    def _merge(self, word: str) -> bytes:
        return _packed([token.id for token in self.whole.model.tokenize(word)])

    def _part(self, part: str) -> bytes:
        if part not in self.parts:
            self.parts[part] = self._merge(part)
        return self.parts[part]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.parts = {"": b""}
        found = self.plain and _ASCII_WORD.fullmatch(word)
        if found:
            ids = self._part(found[1].lower()) + self._part(found[2])
        else:
            ids = _packed(self.whole.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The Python worker's encoder, which later tasks of the worker use again."""
    return WordEncoder(tokenizer)


def _encoder(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), _packed([end_id])
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") + end for text in batch.column("text")]
            offsets = np.cumsum([0, *map(len, ids)]) // len(end)
            tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), tokens], ["id", "tokens"])

    return encode


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id`` and write (id, tokens, place) to ``path``.

    ``tokenizer`` is the text of a tokenizers file; see ``WordEncoder``. Rows are sorted by
    ``id``, nulls first; ``place`` rises with that order over all files. A null text is an
    empty one.
    """
    id_type = docs.schema[id].dataType.simpleString()
    # A stated number of ranges keeps Spark from merging them: encoding is slow for its bytes.
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
        .repartitionByRange(ranges, "id")
        .sortWithinPartitions("id")
        .mapInArrow(_encoder(tokenizer, end_id), f"id {id_type}, tokens array<int>")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumnRenamed("id", id)
        .write.option("orc.bloom.filter.columns", id)
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str, ids: list | None = None, id: str = "doc_id") -> DataFrame:
    """The stored rows; with ``ids`` only stripes that may hold these documents are read."""
    rows = spark.read.orc(path)
    return rows if ids is None else rows.where(F.col(id).isin(ids))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, place, tokens) -> (id, place, n_tokens, ids_crc32)"""
    for batch in batches:
        tokens = batch.column("tokens")
        ends = tokens.offsets.to_numpy()
        data = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        checks = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(ends[1:] - ends[:-1], pa.int64()), pa.array(checks, pa.int64())],
            ["id", "place", "n_tokens", "ids_crc32"],
        )


def token_index(tokens: DataFrame, id: str = "doc_id") -> DataFrame:
    """Return ``id``, start, n_tokens and ids_crc32 of every stored document.

    ``start`` counts the ids of all documents before it. Sums over files are numbered first, so
    no task needs more than one file's rows in order.
    """
    id_type = tokens.schema[id].dataType.simpleString()
    rows = stored(
        tokens.select(id, "place", "tokens")
        .mapInArrow(_digest, f"id {id_type}, place long, n_tokens long, ids_crc32 long")
        .withColumn("file", F.shiftright("place", 33)),
        "token-index",
    )
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = files.select(
        "file", (F.sum("total").over(Window.orderBy("file")) - F.col("total")).alias("before")
    )
    in_file = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return (
        rows.withColumn("within", in_file)
        .join(before, "file")
        .select(F.col("id").alias(id), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
