"""Data-quality checks that return rows for a person to inspect."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.functions import amounts, dates
from modelpoints.functions.codes import SAVINGS_PLAN, plan_family
from modelpoints.operators.filters import exclude_plans


def rows_with_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a null in any of ``columns`` (default: every column of ``df``)."""
    cols = columns if columns is not None else df.columns
    return df.where(reduce(or_, [F.col(f"`{c}`").isNull() for c in cols], F.lit(False)))


def non_positive_premiums(df: DataFrame, column: str = "annual_prem") -> DataFrame:
    """Rows whose premium is zero or negative; a null premium is not reported."""
    return df.where(F.col(column) <= 0)


def audit_scope(cov: DataFrame) -> DataFrame:
    """In-force coverages the pre-check covers: all but savings rows and null plans."""
    return exclude_plans(cov, [SAVINGS_PLAN])


def duplicate_coverage_keys(cov: DataFrame) -> DataFrame:
    """(period, polno, plan, rows, distinct_rows) for keys held by several rows.

    A first pass over the key columns finds the repeated keys. Only their rows are then
    compared whole (nulls compare equal); equal ones are reduced before the shuffle.
    """
    keys = ("period", "polno", "plan")
    repeated = cov.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).count().where(F.col("count") > 1)
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    whole = cov.join(repeated, same_key, "left_semi").groupBy(*cov.columns).agg(F.count("*").alias("_copies"))
    return (
        whole.groupBy("period", "polno", "plan")
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select("period", "polno", "plan", F.col("rows").cast("bigint"),
                F.col("distinct_rows").cast("bigint"))
    )


def duplicate_lookup_keys(frame: DataFrame, lookup: str, key_columns: list[str]) -> DataFrame:
    """(lookup, key, rows, distinct_rows) for lookup keys held by two or more rows."""
    whole = frame.groupBy(*frame.columns).agg(F.count("*").alias("_copies"))
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_columns])
    return (
        whole.groupBy(*key_columns)
        .agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit(lookup).alias("lookup"), key.alias("key"),
                F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def build_blockers(cov: DataFrame) -> DataFrame:
    """In-force rows that would stop the build: an impossible entry date, or a CM
    rider whose rounded sum assured is zero (its reinsured share divides by it)."""
    invalid_doi = cov.where(F.col("doi").isNotNull() & ~dates.is_valid_yyyymmdd(F.col("doi")))
    zero_cm = cov.where(
        (plan_family(F.col("plan")) == "CM") & (amounts.round_whole(F.col("cur_sa")) == 0)
    )
    return invalid_doi.select("period", "polno", "plan", "doi", F.lit("invalid_doi").alias("reason")).unionByName(
        zero_cm.select("period", "polno", "plan", "doi", F.lit("zero_cm_sum_assured").alias("reason"))
    )


def ambiguous_valuation_dates(val_date: DataFrame) -> DataFrame:
    """(period, polno, plan, doi, reason) rows for months with several valuation dates."""
    return (
        val_date.groupBy("period")
        .count()
        .where(F.col("count") >= 2)
        .select(
            "period",
            F.lit(None).cast("string").alias("polno"),
            F.lit(None).cast("string").alias("plan"),
            F.lit(None).cast("decimal(8,0)").alias("doi"),
            F.lit("several_valuation_dates").alias("reason"),
        )
    )


def lookup_gaps(scope: DataFrame, dist_model: DataFrame, spcode: DataFrame, ul_model: DataFrame) -> DataFrame:
    """Missing lookup keys and how many coverage rows each affects.

    Lookups are de-duplicated first so repeated lookup rows do not inflate the counts.
    Each coverage is counted per missing key it reaches: an unmapped partner; a
    distributor without a channel code; a (package, plan, distributor) without a
    product row.
    """
    dm = dist_model.select("partner", "dist").distinct()
    sp_keys = spcode.select(F.col("dist").alias("_sp_dist")).distinct()
    um_keys = ul_model.select(
        F.col("packcode").alias("_m_packcode"),
        F.col("product").alias("_m_product"),
        F.col("dist").alias("_m_dist"),
    ).distinct()
    base = scope.select("period", "partner", "packcode", "plan")
    with_dist = base.join(dm, "partner", "left")

    no_partner = (
        base.join(dm.select("partner").distinct(), "partner", "left_anti")
        .groupBy("period", "partner")
        .agg(F.count("*").alias("rows"))
        .select("period", F.lit("ul_dist_model").alias("lookup"), "partner",
                F.lit(None).cast("string").alias("dist"),
                F.lit(None).cast("string").alias("packcode"),
                F.lit(None).cast("string").alias("plan"), "rows")
    )
    reached = with_dist.where(F.col("dist").isNotNull())
    no_channel = (
        reached.join(sp_keys, reached["dist"] == sp_keys["_sp_dist"], "left_anti")
        .groupBy("period", "dist")
        .agg(F.count("*").alias("rows"))
        .select("period", F.lit("spcode").alias("lookup"),
                F.lit(None).cast("string").alias("partner"), "dist",
                F.lit(None).cast("string").alias("packcode"),
                F.lit(None).cast("string").alias("plan"), "rows")
    )
    cond = (
        (reached["packcode"] == um_keys["_m_packcode"])
        & (reached["plan"] == um_keys["_m_product"])
        & (reached["dist"] == um_keys["_m_dist"])
    )
    no_product = (
        reached.join(um_keys, cond, "left_anti")
        .groupBy("period", "dist", "packcode", "plan")
        .agg(F.count("*").alias("rows"))
        .select("period", F.lit("ul_model").alias("lookup"),
                F.lit(None).cast("string").alias("partner"), "dist", "packcode", "plan", "rows")
    )
    return no_partner.unionByName(no_channel).unionByName(no_product).withColumn(
        "rows", F.col("rows").cast("bigint")
    )
