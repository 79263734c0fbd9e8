"""Running totals and row numbers of keys that may hold most of the rows."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelpoints.session import run_dir
from modelpoints.sources.sinks import write_new_table


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add for each of ``totals`` (new name to summed value) the sum over the row and all before
    it, in ``order`` among the rows of its ``keys`` (nulls are equal).

    A window over the keys would sort each key's rows in one task. Here the rows are dealt by
    ranges of keys and order and stored once; each range sums its own rows, and only the keys
    that reach over several ranges (at most one a range) need the totals of earlier ranges.
    """
    spark = df.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumns({f"_{name}": value for name, value in totals.items()}).repartitionByRange(
        ranges, *keys, *order
    ).withColumn("_range", F.spark_partition_id())
    path = os.path.join(run_dir(spark, "running_totals"), "ranges")
    write_new_table(dealt, path)
    rows = spark.read.schema(dealt.schema).parquet(path)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys, "_range")
        .agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
        .select(
            F.col("_range").alias("_at"),
            *[F.col(k).alias(f"_key_{k}") for k in keys],
            *[F.sum(f"_{name}").over(earlier).alias(f"_before_{name}") for name in totals],
            (F.count("*").over(earlier) > 0).alias("_reaches"),
        )
        .where("_reaches")
        .drop("_reaches")
    )
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({f"_{name}": F.sum(f"_{name}").over(within) for name in totals})
    same = [F.col("_range") == F.col("_at"), *[F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]]
    return summed.join(before, same, "left").select(
        *df.columns,
        *[(F.col(f"_{name}") + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in totals],
    )
