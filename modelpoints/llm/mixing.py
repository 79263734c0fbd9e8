"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words by weight. A source stops at a maximum number of epochs; what
it cannot take goes to the others by weight until none is above its limit. Documents are then
taken whole: each as often as the whole epochs say, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from modelpoints.llm.staging import broadcast_if_small, stored

CELL_BITS = 12


def fill_targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, source_size, weight) with the ``target`` size of each.

    The budget is ``budget_share`` of all sizes. Every pass clamps the sources whose share by
    weight exceeds ``max_epochs`` times their size and spreads the rest over the open ones;
    a clamped source stays clamped, so the passes end. Only sums reach the driver.
    """
    limit = F.col("source_size") * float(max_epochs)
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * budget_share
    per_weight, before = 0.0, None
    while per_weight != before:
        clamped = limit <= F.col("weight") * per_weight
        closed, open_weight = sources.agg(
            F.sum(F.when(clamped, limit).otherwise(0.0)),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight"))),
        ).first()
        before = per_weight
        if open_weight:
            per_weight = max(per_weight, (budget - closed) / open_weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * per_weight))


def mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Return ``id``, key, source, size, source_size, target and copies for every row.

    ``weights`` has one row per source (source, weight); null is a source of its own, and a
    source without a weight gets none of the budget. ``copies`` says how often the mix takes
    the whole document. ``key`` identifies the row's text: equal rows are interchangeable.
    In a seeded order the first documents of a source get one copy more, up to the
    fraction of an epoch that is left; the taken sum misses the target by half a document at
    most. Documents of size 0 follow the same order. An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            F.col(id).alias("id"),
            F.xxhash64(text).alias("key"),
            F.col(source).alias("source"),
            size.cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id), F.col(text)).alias("order"),
        ).withColumn("cell", F.shiftrightunsigned("order", 64 - CELL_BITS)),
        "mix-rows",
    )
    cells = stored(rows.groupBy("source", "cell").agg(F.sum("size").alias("size")), "mix-cells")
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = stored(
        sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source")
        .fillna(0, ["weight"]),
        "mix-sources",
    )
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        fill_targets(weighted, budget_share, max_epochs)
        .withColumn("whole", F.floor(epochs))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    # The cell in which the running size of a source passes the rest that is to be taken.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    last = (
        cells.withColumn("before", running - F.col("size"))
        .join(targets.select(F.col("source").alias("_source"), "rest"), F.col("source").eqNullSafe(F.col("_source")))
        .where(F.col("before") < F.col("rest"))
        .groupBy("_source")
        .agg(F.max(F.struct("cell", "before")).alias("last"))
        .withColumnRenamed("_source", "last_source")
    )
    plan = stored(
        targets.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left").select(
            F.col("source").alias("_source"),
            "source_size",
            "target",
            "whole",
            F.coalesce(F.col("last.cell"), F.lit(-1)).alias("last_cell"),
            (F.col("rest") - F.col("last.before")).alias("room"),
        ),
        "mix-plan",
    )
    in_cell = (
        Window.partitionBy("source", "cell")
        .orderBy("order", "id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    middle = F.col("running") - F.col("size") / 2
    once_more = (F.col("cell") < F.col("last_cell")) | (
        (F.col("cell") == F.col("last_cell")) & (middle < F.col("room"))
    )
    return (
        rows.withColumn("running", F.sum("size").over(in_cell))
        .join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
        .select(
            F.col("id").alias(id),
            "key",
            F.col("source").alias(source),
            "size",
            "source_size",
            "target",
            (F.col("whole") + once_more.cast("long")).alias("copies"),
        )
    )


def take(docs: DataFrame, copies: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as often as ``copies``, the result of ``mix`` on it, says.

    Rows that agree in id and text share their copies evenly.
    """
    shares = stored(
        copies.groupBy(F.col(id).alias("_id"), F.col("key").alias("_key"))
        .agg(F.sum("copies").alias("_copies"), F.count("*").alias("_rows"))
        .where("_copies > 0"),
        "shares",
    )
    keyed = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_doc"), F.xxhash64(text).alias("_text"))
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    rows = keyed.join(shares.where("_rows = 1"), same).select("_row", "_copies")
    repeated = shares.where("_rows > 1")
    if not repeated.isEmpty():
        rank = F.row_number().over(Window.partitionBy("_id", "_key").orderBy("_rows"))
        ranked = keyed.join(repeated, same).withColumn("_rank", rank)
        times = F.floor(F.col("_copies") / F.col("_rows")) + (F.col("_rank") <= F.col("_copies") % F.col("_rows")).cast("int")
        rows = rows.union(ranked.select("_row", times))
    return rows.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select("_row.*")
