"""Loads, checks and streams when months vanish, columns change or nothing qualifies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from modelpoints.config import RunConfig
from modelpoints.operators.filters import in_force
from modelpoints.plans import extract_reports, model_points, portfolio_checks
from modelpoints.plans.ingest import ingest_month
from modelpoints.sources import read_snapshot, read_table
from table_helpers import assert_same_rows


def _write(df, folder, name, mode="overwrite"):
    df.coalesce(1).write.mode(mode).parquet(str(folder / f"{name}.parquet"))


def test_a_month_whose_rows_vanished_is_emptied(spark, small_dir, tmp_path):
    table = str(tmp_path / "coverages")
    for period in (201901, 201902):
        assert ingest_month(spark, small_dir, table, period).count() > 0
    _write(read_table(spark, small_dir, "struc_ul").where("period <> 201902"), tmp_path, "struc_ul")
    assert ingest_month(spark, str(tmp_path), table, 201902).count() == 0
    kept = spark.read.parquet(table).groupBy("period").count().collect()
    assert [r["period"] for r in kept] == [201901]


def test_a_file_without_a_column_fails_by_name(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "struc_ul")
    _write(rows, tmp_path, "struc_ul")
    _write(rows.drop("cur_sa"), tmp_path, "struc_ul", "append")
    with pytest.raises(ValueError, match="missing column cur_sa"):
        ingest_month(spark, str(tmp_path), str(tmp_path / "coverages"))


def test_null_checks_cover_undeclared_columns(spark, small_dir, tmp_path):
    for name, report, period in (
        ("struc_ul", extract_reports.extract_null_rows, 201902),
        ("gmdt", portfolio_checks.gmdt_null_rows, 201812),
    ):
        rows = read_table(spark, small_dir, name).withColumn("added", F.lit(None).cast("string"))
        _write(rows, tmp_path, name)
        month = rows.where(F.col("period") == period)
        expected = month.where(F.upper(F.rtrim("ppstat")) == "IF") if name == "struc_ul" else month
        assert report(spark, str(tmp_path)).count() == expected.count() > 0


def test_split_policies_give_the_same_model_points(spark, small_dir):
    split = model_points.model_points_for(spark, small_dir, 201902, RunConfig(hot_key_rows=5))
    assert_same_rows(split.collect(), model_points.model_point_build(spark, small_dir).collect())


def test_new_business_is_ordered_and_part_of_the_model_points(spark, small_dir):
    stored = model_points.new_business_extract(spark, small_dir)
    names = [r["filename"] for r in stored.select("filename").collect()]
    assert names == sorted(names, key=lambda n: (n is not None, n or "")) and names
    points = model_points.model_point_build(spark, small_dir)
    cov = in_force(read_snapshot(spark, small_dir, 201902))
    planted = stored.union(stored.limit(1).withColumn("polno", F.lit("made up")))
    for rows, failures in ((stored, 0), (planted, 1)):
        checks = {r["check"]: r["failures"] for r in model_points.invariant_checks(points, rows, cov).collect()}
        assert checks["new_business_subset"] == failures
