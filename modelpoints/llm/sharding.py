"""Sharding by size: the smallest capacity that lets a fixed number of shards hold everything.

Equal texts form one group that is never divided. Groups fall into a fixed number of atoms
by a hash of the text, so only the atoms' total sizes (a table of bounded length) are ordered
and searched, however many rows there are.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from modelpoints.llm.staging import stored

ATOM_BITS = 14
# Rows are numbered in cells of at most about this part of the whole.
CELLS = 1024


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered ``sizes`` into contiguous runs whose largest total is as small as possible.

    Returns the first position of each run after the first. A binary search finds the
    smallest capacity for which greedy filling needs at most ``shards`` runs. Each run then
    ends near the mean of what is left, as far as that capacity allows for the runs behind it.
    """
    sums = [0, *accumulate(sizes)]
    n, total = len(sizes), sums[-1]

    def ends(capacity: int, start: int) -> int:
        return bisect_right(sums, sums[start] + capacity) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = ends(capacity, at)
        return at == n

    low, high = max([*sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)

    needed = [0] * (n + 1)  # runs that the sizes from here on need at this capacity
    for i in range(n - 1, -1, -1):
        needed[i] = 1 + needed[ends(low, i)]
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        goal = sums[at] + (total - sums[at]) / (left + 1)
        most = ends(low, at)
        end = min(most, bisect_right(sums, goal) - 1)
        if end < most and sums[end + 1] - goal < goal - sums[end]:
            end += 1
        while needed[end] > left:
            end += 1
        cuts.append(end)
        at = end
    return cuts


def shard_by_size(
    docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text", row_overhead: int = 16
) -> DataFrame:
    """Place every row into one of ``shards`` shards of nearly equal bytes.

    Returns ``id``, size (UTF-8 bytes of the text plus ``row_overhead``), text_crc32, shard
    and slot (gapless from 0 within the shard). Rows with equal texts share a shard; a null
    text counts as empty. A group larger than the mean makes its shard as large as itself.
    Repeated rows get a slot each. An empty table gives an empty result.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id),
            (F.octet_length(value) + row_overhead).cast("long").alias("size"),
            F.crc32(value.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(value), 64 - ATOM_BITS).alias("atom"),
        ),
        "shard-rows",
    )
    # Atoms that fill a shard alone come first, so the others can share the rest evenly.
    totals = F.sum("bytes").over(Window.partitionBy())
    oversized = F.when(F.col("bytes") * shards >= totals, F.col("bytes"))
    atoms = stored(
        rows.groupBy("atom")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .withColumn("oversized", oversized)
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("oversized"), "atom")) - 1),
        "shard-atoms",
    )
    sizes = [r["bytes"] for r in atoms.select("rank", "bytes").orderBy("rank").collect()]
    cuts = minimax_cuts(sizes, shards) if sizes else []
    total = atoms.agg(F.sum("rows")).first()[0] or 1
    plan = atoms.select(
        "atom",
        F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("rank"))).alias("shard")
        if cuts
        else F.lit(0).alias("shard"),
        F.ceil(F.col("rows") * CELLS / total).alias("parts"),
    )
    # An atom with many rows is numbered in several parts.
    placed = rows.join(F.broadcast(plan), "atom").withColumn(
        "part", F.pmod(F.xxhash64(id, "size"), F.col("parts"))
    )
    in_shard = Window.partitionBy("shard").orderBy("atom", "part")
    cells = (
        placed.groupBy("shard", "atom", "part")
        .agg(F.count("*").alias("rows"))
        .withColumn("first_slot", F.sum("rows").over(in_shard) - F.col("rows"))
        .select("atom", "part", "first_slot")
    )
    in_cell = Window.partitionBy("atom", "part").orderBy(id, "text_crc32", "size")
    return (
        placed.withColumn("row", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(cells), ["atom", "part"])
        .select(
            id, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("row")).alias("slot")
        )
    )
