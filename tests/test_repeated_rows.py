"""Separating repeated extract rows loses none of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_helpers import assert_same_rows
from modelpoints.plans import ingest


def test_kept_and_removed_rows_are_the_whole_extract(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "COPY_BLOCK", 4)
    # Made-up rows: one repeated 11 times over two extractions, one with a null, one single.
    rows = [("A", 1, 1)] * 8 + [("A", 1, 2)] * 3 + [("A", None, 1)] * 2 + [("B", 1, 1)]
    extract = spark.createDataFrame(rows, "polno string, term int, day int").select(
        "polno", "term", F.timestamp_seconds("day").alias("extracted_at")
    )
    kept_path, removed_path = str(tmp_path / "kept"), str(tmp_path / "removed")
    ingest.separate_repeats(extract, kept_path, removed_path)
    kept, removed = spark.read.parquet(kept_path), spark.read.parquet(removed_path)
    seconds = F.unix_seconds("extracted_at")
    assert_same_rows(kept.select("polno", "term", seconds).collect(), [("A", 1, 2), ("A", None, 1), ("B", 1, 1)])
    assert_same_rows(kept.union(removed).collect(), extract.collect())

    ingest.separate_repeats(kept, str(tmp_path / "again"), str(tmp_path / "none"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "again")).collect(), kept.collect())
    assert spark.read.parquet(str(tmp_path / "none")).count() == 0
