"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task. The extract has group policies
with a large share of a month's rows, so joins of coverages to per-policy tables first
find the hot keys, then spread each hot key's coverage rows over several salt values
and copy the matching per-policy rows to every salt. Cold keys join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame | None:
    """Keys of ``df`` with at least ``rows_per_task`` rows and how many splits each
    needs, as a small broadcast table; None when there are none.

    The count is a partial aggregation, so the hot keys themselves do not skew it. There
    are at most as many hot keys as ``df`` has times ``rows_per_task`` rows.
    """
    rows = df.groupBy(*keys).count().where(F.col("count") >= rows_per_task).collect()
    if not rows:
        return None
    fields = [df.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField("_splits", T.IntegerType())]
    )
    data = [
        tuple(r[k] for k in keys) + (int(-(-r["count"] // rows_per_task)),) for r in rows
    ]
    return F.broadcast(df.sparkSession.createDataFrame(data, schema))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, keys, "left")`` with hot keys of ``left`` split over tasks.

    Each hot row gets a salt in [0, splits) from a hash of its own columns, so a
    recomputed task gives the same salts, and every ``right`` row of a hot key is copied
    once per salt; the result equals the plain left join. Hot keys are counted on
    ``key_source`` (default ``left``), which needs only the key columns.
    """
    keys = list(keys)
    counted = (key_source if key_source is not None else left).select(*keys)
    hot = hot_keys(counted, keys, rows_per_task)
    if hot is None:
        return left.join(right, keys, "left")
    salted_left = left.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_splits").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*left.columns), F.col("_splits")))
        .cast("int"),
    ).drop("_splits")
    salted_right = right.join(hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_splits").isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col("_splits") - 1)
            )
        ),
    ).drop("_splits")
    return salted_left.join(salted_right, keys + ["_salt"], "left").drop("_salt")
