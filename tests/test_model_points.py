"""The model-point build and the jobs around it: invariants, the month layout,
new business, every-month builds, the month-end run, reruns and the sketches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from table_helpers import assert_same_rows
from modelpoints.plans import ingest, model_points, monitoring
from modelpoints.schemas import MODEL_POINT_COLUMNS


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_invariants_hold(spark, tables_dir):
    checks = model_points.model_point_invariants(spark, tables_dir).collect()
    assert {r["check"] for r in checks} >= {"new_business_subset", "no_savings_product", "sum_assured_reconciles"}
    failed = [tuple(r) for r in checks if r["failures"] != 0]
    assert not failed


def test_layout_and_new_business(spark, tables_dir):
    mp = model_points.model_point_build(spark, tables_dir)
    assert mp.columns == list(MODEL_POINT_COLUMNS)
    assert len(mp.columns) == 53
    nb = model_points.new_business_extract(spark, tables_dir)
    assert_same_rows(nb.collect(), mp.where(F.col("nb_ind") == 1).collect())


def test_all_periods_equals_each_month(spark, tables_dir):
    every = model_points.model_points_all_periods(spark, tables_dir)
    months = [r[0] for r in every.select("period").distinct().collect()]
    assert 201902 in months
    for month in months:
        one = model_points.model_point_build(spark, tables_dir, month)
        assert_same_rows(every.where(F.col("period") == month).select(*MODEL_POINT_COLUMNS).collect(),
                         one.collect())


def test_ingest_rerun_replaces_only_its_month(spark, small_dir, tmp_path):
    path = str(tmp_path / "struc_ul")
    first = ingest.ingest_month(spark, small_dir, path, 201901).count()
    ingest.ingest_month(spark, small_dir, path, 201902)
    ingest.ingest_month(spark, small_dir, path, 201902)
    stored = spark.read.parquet(path)
    assert stored.where(F.col("period") == 201901).count() == first
    assert stored.where(F.col("period") == 201902).count() == ingest.snapshot_ingest(spark, small_dir).count()


def test_distinct_policy_estimates_close(spark, mid_dir):
    from modelpoints.operators.filters import in_force
    from modelpoints.sources import load_lookups, read_snapshot

    est = {(r["period"], r["dist"]): r["policies_est"]
           for r in monitoring.approx_distinct_policies_by_channel(spark, mid_dir).collect()}
    dm = load_lookups(spark, mid_dir).dist_model.select("partner", "dist").distinct()
    exact = (in_force(read_snapshot(spark, mid_dir)).join(dm, "partner", "left")
             .groupBy("period", "dist").agg(F.countDistinct("polno").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r["period"], r["dist"])] - r["n"]) <= max(2, 0.05 * r["n"])


def test_premium_quantiles_within_rank_error(spark, mid_dir):
    from modelpoints.functions import amounts, codes
    from modelpoints.operators.filters import in_force
    from modelpoints.sources import read_snapshot

    got = {(r["period"], r["plan"]): (r["p50"], r["p99"])
           for r in monitoring.approx_premium_quantiles_by_product(spark, mid_dir).collect()}
    ap = amounts.modal_total(F.col("op"), F.col("ehp"), F.col("eop")) * codes.premium_frequency(
        F.col("mode"), F.col("plan"))
    values = (in_force(read_snapshot(spark, mid_dir)).where(F.col("plan").isNotNull())
              .select("period", "plan", ap.cast("double").alias("ap")).where(F.col("ap").isNotNull())
              .groupBy("period", "plan").agg(F.sort_array(F.collect_list("ap")).alias("v")).collect())
    assert len(values) == len(got)
    for r in values:
        v = r["v"]
        for q, est in zip((0.5, 0.99), got[(r["period"], r["plan"])]):
            lo, hi = v[max(0, int((q - 0.01) * len(v)) - 1)], v[min(len(v) - 1, int((q + 0.01) * len(v)) + 1)]
            assert lo <= est <= hi


@pytest.mark.parametrize("name", ["model_point_build", "new_business_extract", "savings_merge",
                                  "protection_savings_split", "model_points_all_periods",
                                  "new_business_all_periods", "month_end_model_point_run",
                                  "model_point_totals_by_product", "model_point_invariants"])
def test_build_matches_sql(spark, tables_dir, name):
    from table_helpers import assert_matches_sql, duck

    sql = getattr(model_points, name.upper() + "_SQL")
    assert_matches_sql(getattr(model_points, name)(spark, tables_dir), duck(tables_dir), sql)


def test_each_model_point_is_in_the_file_of_its_name(spark, tables_dir, tmp_path):
    named_path, unnamed_path = str(tmp_path / "named"), str(tmp_path / "unnamed")
    mp = model_points.model_point_build(spark, tables_dir)
    model_points.write_model_point_files(mp, named_path, unnamed_path)
    named, unnamed = spark.read.parquet(named_path), spark.read.parquet(unnamed_path)
    assert named.where("filename <> file").count() == 0
    assert unnamed.where("filename IS NOT NULL").count() == 0
    assert_same_rows(named.select(mp.columns).union(unnamed).collect(), mp.collect())
