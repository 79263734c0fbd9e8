"""Training sequences in which related documents stand together.

Documents are cut into sequences of equal length without gaps. The document that opens a
sequence is a query to a BM25 index of its shard, and its best unused neighbours fill the
sequence; the last of them is cut and opens the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from modelpoints.llm.byte_encoder import byte_encoder
from modelpoints.llm.staging import stored

# Documents of one shard of the index.
SHARD_DOCS = 512
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def _tokenized(ranks: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") + end for text in batch.column("text")]
            rarest = [int(np.frombuffer(i, encoder.dtype).max()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.binary()), pa.array(rarest, pa.int32())], ["id", "ids", "rarest"]
            )

    return encode


def term_counts(docs: list[np.ndarray], vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, document, count) of all terms of ``docs``, in order of terms."""
    number = np.uint32 if vocabulary * len(docs) < 2**32 else np.uint64
    owner = np.repeat(np.arange(len(docs), dtype=number), list(map(len, docs)))
    pairs, counts = np.unique(np.concatenate(docs).astype(number) * number(len(docs)) + owner, return_counts=True)
    return pairs // number(len(docs)), pairs % number(len(docs)), counts


def _shards(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and tokens of consecutive documents, ``SHARD_DOCS`` at a time."""
    names, docs = [], []
    for batch in batches:
        for name, ids in zip(batch.column("id").to_pylist(), batch.column("ids")):
            names.append(name)
            docs.append(np.frombuffer(ids.as_py(), dtype))
            if len(docs) == SHARD_DOCS:
                yield names, docs
                names, docs = [], []
    if docs:
        yield names, docs


def _document_counts(vocabulary: int, dtype: np.dtype):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for _, docs in _shards(batches, dtype):
            total += np.bincount(term_counts(docs, vocabulary)[0].astype(np.int64), minlength=vocabulary)
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "docs"])

    return count


class ShardIndex:
    """An inverted index of some documents with the BM25 weight of every posting.

    ``rarity`` is each term's weight in the whole corpus; terms without one are left out.
    """

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.docs, self.rarity = docs, rarity
        terms, self.owners, counts = term_counts(docs, len(rarity))
        lengths = np.array(list(map(len, docs)))[self.owners]
        damping = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * lengths / mean_length)
        self.weights = rarity[terms] * counts * (_SATURATION + 1) / (counts + damping)
        self.starts = np.searchsorted(terms, np.arange(len(rarity) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document for the terms of ``doc``."""
        asked = np.zeros(len(self.rarity), bool)
        asked[self.docs[doc]] = True
        terms = np.flatnonzero(asked & (self.rarity > 0))
        first, sizes = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        skipped = first - (np.cumsum(sizes) - sizes)
        postings = np.arange(sizes.sum()) + np.repeat(skipped, sizes)
        return np.bincount(self.owners[postings], self.weights[postings], minlength=len(self.docs))


def packed(index: ShardIndex, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of the pieces of all documents."""
    unused = np.ones(len(index.docs), bool)
    scores = np.zeros(len(index.docs))
    sequence = offset = 0
    for _ in index.docs:
        doc = int(np.argmax(np.where(unused, scores, -1)))
        unused[doc] = False
        start, size = 0, len(index.docs[doc])
        opens = offset == 0
        while start < size:
            length = min(size - start, window - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, opens = sequence + 1, 0, start < size
        if opens and offset and unused.any():
            scores = index.scores(doc)


def _packed_shards(rarity: np.ndarray, mean_length: float, window: int, dtype: np.dtype, id_type: pa.DataType):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequences are numbered within the task's own range.
        first = TaskContext.get().partitionId() << 40
        for names, docs in _shards(batches, dtype):
            pieces = list(packed(ShardIndex(docs, rarity, mean_length), window))
            owner, start, length, sequence, offset = np.array(pieces, np.int64).T
            ids = [docs[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces]
            sizes = np.array(list(map(len, docs)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in owner], id_type), pa.array(start), pa.array(length), pa.array(ids, pa.binary()),
                    pa.array(sizes[owner]), pa.array(sequence + first), pa.array(offset),
                ],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            first += int(sequence[-1]) + 1

    return pack


def pack_by_retrieval(
    docs: DataFrame, ranks: str, window: int = 1024, end_id: int = 0, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the pieces of all documents in sequences of at most ``window`` tokens.

    ``ranks`` is the text of a byte-pair rank file (see ``byte_encoder``). Each row has ``id``, start
    (the document's ids before the piece), length, ids (little-endian 32-bit numbers),
    doc_tokens, sequence_id and offset. Every document ends with ``end_id``; a null or empty text
    is only that. Only the last sequence of a shard is shorter than ``window``.

    Documents with the same rarest token are neighbours in the order that is cut into shards of
    ``SHARD_DOCS``. How rare a term is, and the mean length, are counted over all documents.
    The driver receives one number for each entry of the vocabulary.
    """
    spark = docs.sparkSession
    encoder = byte_encoder(ranks)
    vocabulary, dtype = encoder.size, encoder.dtype
    id_type = docs.schema[id].dataType.simpleString()
    tokens = stored(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
            _tokenized(ranks, end_id), f"id {id_type}, ids binary, rarest int"
        ),
        "byte-tokens",
    )
    n_docs, n_bytes = tokens.agg(F.count("*"), F.sum(F.octet_length("ids"))).first()
    held = np.zeros(vocabulary)
    counts = tokens.select("id", "ids").mapInArrow(_document_counts(vocabulary, dtype), "term long, docs long")
    for term, count in counts.groupBy("term").agg(F.sum("docs")).collect():
        held[term] = count
    rarity = np.maximum(np.log((n_docs - held + 0.5) / (held + 0.5)), 0)
    mean_length = (n_bytes or 0) / dtype.itemsize / max(n_docs, 1)
    pieces = f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return (
        tokens.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("rarest"), "id")
        .sortWithinPartitions(F.xxhash64("rarest"), "id")
        .mapInArrow(_packed_shards(rarity, mean_length, window, dtype, to_arrow_type(docs.schema[id].dataType)), pieces)
        .withColumnRenamed("id", id)
    )
