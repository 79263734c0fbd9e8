"""Protection and savings components of R7 policies.

An R7 policy carries a protection row (R7PD) and a savings row (R7SD). Model points
hold one row per protection row with the savings measures added in, and a ``_a``
(protection) and ``_c`` (savings) split of seven measures. Every savings row of the
policy meets every protection row, so two savings rows give two model points;
``savings_fanout_policies`` lists such policies and ``orphan_savings`` the policies
whose savings row has no protection row to fold into.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.functions.amounts import MONEY, UNITS
from modelpoints.functions.codes import PROTECTION_PLAN, SAVINGS_PLAN
from modelpoints.operators import KEYS

# Measures added from the savings row into the protection row.
MERGED_MEASURES = (
    "annual_prem_b", "annual_prem_xh", "annual_prem_xo", "annual_prem", "sum_assured",
    "val_units", "init_sa", "no_unit", "sa_basic",
)
# Measures also shown split into protection (_a) and savings (_c) parts.
SPLIT_MEASURES = (
    "annual_prem_b", "annual_prem_xh", "annual_prem_xo", "annual_prem", "sum_assured",
    "val_units", "init_sa",
)


def fold_savings(df: DataFrame) -> DataFrame:
    """Add the savings parts (``_sv_*`` columns, null on rows without savings) into
    the measures, add the ``_a``/``_c`` split and ``cur_sa_total``, drop the parts."""
    merged = {}
    for m in MERGED_MEASURES:
        target = UNITS if m == "no_unit" else MONEY
        merged[m] = (F.col(m) + F.coalesce(F.col(f"_sv_{m}"), F.lit(0))).cast(target)
    split = {}
    for m in SPLIT_MEASURES:
        split[f"{m}_a"] = F.col(m).cast(MONEY)
        split[f"{m}_c"] = F.coalesce(F.col(f"_sv_{m}"), F.lit(0)).cast(MONEY)
    out = df.withColumns(split).withColumns(merged)
    out = out.withColumn("cur_sa_total", F.col("sum_assured"))
    return out.drop(*[f"_sv_{m}" for m in MERGED_MEASURES])


def savings_only_policies(cov: DataFrame) -> DataFrame:
    """(period, polno) with a savings row and no protection row; set semantics.

    One pass counts both kinds of row per policy (a partial aggregation, so a large
    policy is reduced before the shuffle) instead of a distinct and an anti-join.
    """
    plan = F.col("plan")
    return (
        cov.where(plan.isin(PROTECTION_PLAN, SAVINGS_PLAN))
        .groupBy(*KEYS)
        .agg(
            F.count(F.when(plan == SAVINGS_PLAN, 1)).alias("_sd"),
            F.count(F.when(plan == PROTECTION_PLAN, 1)).alias("_pd"),
        )
        .where((F.col("_sd") > 0) & (F.col("_pd") == 0))
        .select(*KEYS)
    )


def orphan_savings(cov: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every in-force row of the savings-only policies, which the merge would drop.

    The policy list is stored once, and usually short: when a count shows it within
    ``max_broadcast_rows`` it is broadcast and the coverage rows are filtered where
    they are read, without a shuffle; a longer list takes a shuffle join.
    """
    from modelpoints.session import run_dir
    from modelpoints.sources.sinks import write_new_table
    from modelpoints.sources.tables import bounded_broadcast

    policies = savings_only_policies(cov)
    path = os.path.join(run_dir(cov.sparkSession, "savings_only"), "policies")
    write_new_table(policies, path)
    stored = cov.sparkSession.read.schema(policies.schema).parquet(path)
    orphans = bounded_broadcast(stored, max_broadcast_rows)
    return cov.join(orphans, list(KEYS), "left_semi").select(*cov.columns)


def savings_fanout(cov: DataFrame) -> DataFrame:
    """(period, polno, r7pd_rows, r7sd_rows) of policies with a protection row and at
    least two savings rows."""
    return (
        cov.where(F.col("plan").isin(PROTECTION_PLAN, SAVINGS_PLAN))
        .groupBy(*KEYS)
        .agg(
            F.count(F.when(F.col("plan") == PROTECTION_PLAN, 1)).alias("r7pd_rows"),
            F.count(F.when(F.col("plan") == SAVINGS_PLAN, 1)).alias("r7sd_rows"),
        )
        .where((F.col("r7pd_rows") >= 1) & (F.col("r7sd_rows") >= 2))
    )
