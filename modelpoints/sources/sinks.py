"""Storing results as Parquet tables with the write semantics each job needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def write_new_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new table; fail if a table already exists at ``path``."""
    df.write.mode("errorifexists").parquet(path)


def write_replacing(df: DataFrame, path: str) -> None:
    """Store ``df`` at ``path``, replacing the previous table there."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str | list[str] = "period") -> None:
    """Replace only the partitions (of ``column``, or of several columns) that ``df``
    holds; keep the others.

    Dynamic partition overwrite stages the new files and swaps whole partitions in at
    commit, so a rerun after a failure leaves the same table.
    """
    columns = [column] if isinstance(column, str) else list(column)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, touched: Sequence[Row]) -> None:
    """Replace the partitions named by the rows ``touched`` (their fields are the partition
    columns); one that ``df`` has no rows for is emptied. ``df`` must not read from ``path``."""
    columns = list(touched[0].asDict())
    write_partitioned(df, path, columns)
    present = set(map(tuple, df.select(*columns).distinct().collect()))
    empty = df.sparkSession.createDataFrame([], df.drop(*columns).schema)
    for row in touched:
        if tuple(row) not in present:
            folder = "/".join(f"{name}={value}" for name, value in row.asDict().items())
            empty.write.mode("overwrite").parquet(f"{path}/{folder}")


def write_month_partition(df: DataFrame, path: str, period: int) -> None:
    """Replace month ``period`` of a month-partitioned table with ``df``'s rows.

    Rows of other months in ``df`` are refused, so one month's load can never touch
    another month. A month without rows is emptied.
    """
    checked = df.withColumn(
        "period",
        F.when(F.col("period") == F.lit(period), F.col("period")).otherwise(
            F.raise_error(F.lit(f"row outside month {period}"))
        ).cast("int"),
    )
    held = checked.where(F.col("period").isNotNull()).drop("period")
    held.write.mode("overwrite").parquet(f"{path}/period={period}")
