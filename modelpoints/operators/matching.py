"""Pairing the rows of two tables that share no unique key."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.operators.running import with_running_totals
from modelpoints.session import run_dir
from modelpoints.sources.sinks import write_new_table


def unmatched_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], fields: Sequence[str], rounds: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair rows one to one within ``keys`` and return the pairs that differ in ``fields``, and
    the rows left alone: the keys with ``left`` and ``right``, structs of the fields or null.

    Rows that agree in all fields pair first and are not returned. Each of ``rounds`` then
    pairs what is left and agrees in its fields; both sides are sorted by ``fields``, nulls
    first, and equal positions pair. Nulls are equal. Equal rows are counted before anything
    is sorted, and positions are found without gathering a key's rows in one task.
    """
    spark = left.sparkSession
    sides = [
        df.select(*keys, F.struct(*fields).alias("value"), F.lit(side).alias("side"))
        for df, side in ((left, 1), (right, -1))
    ]
    surplus = sides[0].union(sides[1]).groupBy(*keys, "value").agg(F.sum("side").alias("n")).where("n <> 0")
    rest = surplus.select(
        *keys, "value", F.signum("n").cast("int").alias("side"), F.explode(F.array_repeat(F.lit(0), F.abs("n").cast("int")))
    ).drop("col")
    order = [F.col(f"value.{f}").asc_nulls_first() for f in fields]
    paired = []
    for agreeing in rounds:
        equal = [f"_equal_{f}" for f in agreeing]
        within = rest.select("*", *[F.col(f"value.{f}").alias(e) for f, e in zip(agreeing, equal)])
        placed = with_running_totals(within, [*keys, *equal, "side"], order, {"place": F.lit(1)})
        met = placed.groupBy(*keys, *equal, "place").agg(
            F.max(F.when(F.col("side") == 1, F.col("value"))).alias("left"),
            F.max(F.when(F.col("side") == -1, F.col("value"))).alias("right"),
        ).select(*keys, "left", "right")
        path = os.path.join(run_dir(spark, "matching"), "pairs")
        write_new_table(met, path)
        met = spark.read.schema(met.schema).parquet(path)
        alone = F.col("left").isNull() | F.col("right").isNull()
        paired.append(met.where(~alone))
        rest = met.where(alone).select(
            *keys, F.coalesce("left", "right").alias("value"), F.when(F.col("left").isNull(), -1).otherwise(1).alias("side")
        )
    result = rest.select(
        *keys, F.when(F.col("side") == 1, F.col("value")).alias("left"), F.when(F.col("side") == -1, F.col("value")).alias("right")
    )
    for pairs in paired:
        result = result.union(pairs)
    return result
