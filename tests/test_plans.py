"""Physical plans keep the shape the jobs are designed for: filters reach the Parquet
scan, row-level reports run without a shuffle, and no plan pairs rows without a key."""

from __future__ import annotations

import pytest

from modelpoints.plans import extract_reports, lookup_reports, model_points, portfolio_checks


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_SHUFFLE = [
    extract_reports.in_force_coverages,
    extract_reports.entry_age_legacy,
    extract_reports.annualized_premiums,
    extract_reports.reinsurance_terms,
    lookup_reports.with_product_model_report,
    lookup_reports.allocation_rate,
    lookup_reports.audit,
    portfolio_checks.premium_validation,
]


@pytest.mark.parametrize("job", NO_SHUFFLE, ids=lambda f: f.__name__)
def test_row_reports_do_not_shuffle(spark, small_dir, job):
    df = job(spark, small_dir, 201902) if job is lookup_reports.audit else job(spark, small_dir)
    plan = plan_of(df)
    assert "Exchange hashpartitioning" not in plan
    assert "SortMergeJoin" not in plan


def test_month_filter_reaches_scan(spark, small_dir):
    """The extract is read for the coverages and for their savings rows; tiers and base sums
    assured come from stored tables, which have no partner."""
    plan = plan_of(model_points.model_point_build(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "partner#" in line and "polno#" in line]
    assert 1 <= len(scans) <= 2
    assert all("EqualTo(period,201902)" in line for line in scans)
    # The main scan reads only the columns the build uses.
    assert all("extracted_at" not in line for line in scans)
