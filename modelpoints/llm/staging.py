"""Tables that a job writes once and reads several times, and broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from modelpoints.session import run_dir

# Rows of narrow tables (a few dozen bytes a row) that may be sent to every executor.
BROADCAST_ROWS = 200_000
# Keys that may be sent to every executor as marks of two bytes, and how many share a row.
MARKED_KEYS = 50_000_000
MARKS_PER_ROW = 256


def stored(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` under the session's shared folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation of what lies
    before them, and several steps share one pass over the corpus. ``compression`` is a Parquet codec, by
    default the session's.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows.

    A longer table is returned as it is; Spark then shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def likely_among(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` without nearly all of those whose ``column`` is not in the stored ``keys``.

    It goes before a join of long rows with few keys: what the join would drop is dropped where
    it is read, and not shuffled. Every executor gets a 16-bit mark of each key; a row with a key's
    mark but not the key stays. With more than ``MARKED_KEYS`` keys all rows stay.
    """
    n_keys = keys.count()
    if n_keys > MARKED_KEYS:
        return rows
    hashed = F.xxhash64(column)
    cell, mark = F.pmod(hashed, F.lit(n_keys // MARKS_PER_ROW + 1)), F.shiftright(hashed, 48).cast("short")
    marks = keys.groupBy(cell.alias("_cell")).agg(F.collect_set(mark).alias("_marks"))
    return (
        rows.join(F.broadcast(marks), cell == F.col("_cell"))
        .where(F.array_contains("_marks", mark))
        .drop("_cell", "_marks")
    )
