"""Hard negatives of anchor vectors: rows of another label that score just below a positive.

Anchors are linked into a tree of short edges. A row's score at one anchor, plus or minus the
edge's length times the row's norm, bounds its score at the next one, so that only rows whose
bounds reach into a window of wanted scores are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from modelpoints.llm.staging import stored

# Anchors that are searched together, and rows that a task compares with them at a time.
BLOCK_ANCHORS = 2048
SLICE_ROWS = 2048


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """(row, depth, edge length) of a shortest spanning tree, each parent before its children
    and each branch in one piece."""
    n = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    nearest = np.full(n, np.inf)
    parent = np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    children: list[list[int]] = [[] for _ in range(n)]
    last = 0
    for _ in range(n - 1):
        outside[last] = False
        distances = squares + squares[last] - 2 * (vectors @ vectors[last])
        closer = outside & (distances < nearest)
        nearest[closer], parent[closer] = distances[closer], last
        last = int(np.argmin(np.where(outside, nearest, np.inf)))
        children[parent[last]].append(last)
    edges = np.sqrt(np.maximum(np.where(np.isinf(nearest), 0, nearest), 0))
    order, waiting = [], [(0, 0)]
    while waiting:
        row, depth = waiting.pop()
        order.append((row, depth, float(edges[row])))
        waiting += [(child, depth + 1) for child in children[row]]
    return order


@dataclass
class Block:
    """Anchors of one search with the score windows in which each wants its best ``most`` rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    most: int
    windows: list[list[tuple[float, float]]]
    tree: list[tuple[int, int, float]] = field(default_factory=list)


class _Best:
    """The best rows that one anchor has met so far in each of its windows."""

    def __init__(self, windows: list[tuple[float, float]], most: int):
        self.windows, self.most = windows, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)
        self.low = min((low for low, _ in windows), default=np.inf)
        self.high = max((high for _, high in windows), default=-np.inf)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        wanted, lows = np.zeros(len(ids), bool), []
        for low, high in self.windows:
            first = np.searchsorted(-scores, -high, side="left")
            end = np.searchsorted(-scores, -low, side="right")
            full = end - first >= self.most
            end = min(end, first + self.most)
            wanted[first:end] = True
            lows.append(scores[end - 1] if full else low)
        self.scores, self.ids, self.low = scores[wanted], ids[wanted], min(lows)


def search(block: Block, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[_Best]:
    """The best rows of ``batches`` (ids, labels, vectors) for each anchor of ``block``."""
    best = [_Best(windows, block.most) for windows in block.windows]
    bounds: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0))] * len(block.ids)
    for ids, labels, vectors in batches:
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) * (1 + 1e-9)
        for anchor, depth, edge in block.tree:
            if depth:
                known, reach = bounds[depth - 1]
                reach = reach + edge * norms
            else:
                known, reach = np.zeros(len(ids)), np.full(len(ids), np.inf)
            found = best[anchor]
            near = (known + reach >= found.low - 0.5) & (known - reach <= found.high + 0.5)
            if not depth:
                near[:] = True
            again = np.flatnonzero(near)
            if len(again):
                scores = vectors[again] @ block.vectors[anchor]
                known = known.copy()
                known[again], reach[again] = scores, 0
                wanted = (scores >= found.low) & (scores <= found.high) & (ids[again] != block.ids[anchor])
                wanted &= (labels[again] == block.labels[anchor]) == block.same_label
                if wanted.any():
                    found.add(scores[wanted], ids[again][wanted])
            bounds[depth] = known, reach
    return best


def _searched(block: Block):
    def slices(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            for first in range(0, len(ids), SLICE_ROWS):
                rows = slice(first, first + SLICE_ROWS)
                yield ids[rows], labels[rows], vectors[rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search(block, slices(batches))
        anchors = np.repeat(block.ids, [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchors, pa.int64()),
                pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
                pa.array(np.concatenate([b.scores for b in best]).astype(np.int64), pa.int64()),
            ],
            ["anchor_id", "id", "score"],
        )

    return run


def _first(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The ``most`` best rows of each key with their rank; equal scores by id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def usable(rows: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """(id, label, vector) of the rows that take part, with components as whole numbers."""
    component = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.exists(vector, component).alias("broken"),
    ).where("id is not null and label is not null and vector is not null and not broken").drop("broken")


def hard_negatives(
    rows: DataFrame, anchor: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``anchor`` says which rows are anchors. A score is the inner product of two vectors whose
    components are multiplied by ``scale`` and rounded down; higher is better, and of equal
    scores the smaller id. An anchor's positives are its best rows of the same label; the
    negatives of a positive are the best rows of other labels that score at most as high, and
    at least ``least_percent`` of it. Rows without an id, label or vector, or with a component that
    is null or not finite, take no part, and vectors meet only those of the same length.
    Repeated rows count as one. Scores are exact up to 2^53.

    Anchors are searched in blocks of bounded size, each in two passes over all rows.
    """
    spark = rows.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = usable(rows, id, vector, label, scale)
    pool = stored(part.dropDuplicates(["id"]).repartition(tasks, "id"), "vectors")
    chosen = usable(rows.where(anchor), id, vector, label, scale).dropDuplicates(["id"])
    chosen = stored(chosen.withColumn("length", F.size("vector")), "anchors")
    results = []
    for length, count in sorted(map(tuple, chosen.where("length > 0").groupBy("length").count().collect())):
        blocks = -(-count // BLOCK_ANCHORS)
        rows_of_length = pool.where(F.size("vector") == length)
        for number in range(blocks):
            members = chosen.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number))
            held = members.orderBy("id").toPandas()
            if len(held):
                results.append(_block_negatives(rows_of_length, held, positives, negatives, least_percent))
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = spark.createDataFrame([], empty)
    for result in results:
        found = found.union(result)
    return found


def _block_negatives(pool: DataFrame, held, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hard negatives of one block of anchors, stored."""
    vectors = np.stack(held["vector"])
    anchors = held["id"].to_numpy(), held["label"].to_numpy(), vectors
    tree = spanning_tree(vectors)
    found_columns = "anchor_id long, id long, score long"
    wanted = Block(*anchors, True, positives, [[(-np.inf, np.inf)]] * len(held), tree)
    near = stored(_first(pool.mapInArrow(_searched(wanted), found_columns), ["anchor_id"], positives), "positives")
    windows: dict[int, list[tuple[float, float]]] = {}
    for row in near.collect():
        windows.setdefault(row["anchor_id"], []).append((-(-least_percent * row["score"] // 100), row["score"]))
    windows = {key: [w for w in some if w[0] <= w[1]] for key, some in windows.items()}
    wanted = Block(*anchors, False, negatives, [windows.get(key, []) for key in anchors[0].tolist()], tree)
    others = pool.mapInArrow(_searched(wanted), found_columns)
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).join(others, "anchor_id")
    inside = (F.col("score") * 100 >= F.col("positive_score") * least_percent) & (F.col("score") <= F.col("positive_score"))
    ranked = _first(pairs.where(inside), ["anchor_id", "positive_id"], negatives)
    return stored(
        ranked.select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ),
        "hard-negatives",
    )
