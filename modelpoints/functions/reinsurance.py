"""Reinsurance flag and reinsured percentage from the product and its sum assured."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions.codes import plan_family


def reinsurance_flag(product: Column, sa: Column, cfg: RunConfig) -> Column:
    """1 for every CM rider and for R1LD bases above the retention, else 0."""
    return (
        F.when(plan_family(product) == "CM", 1)
        .when(product != "R1LD", 0)
        .when(sa > F.lit(cfg.r1ld_retention), 1)
        .otherwise(0)
        .cast("int")
    )


def reinsured_percentage(product: Column, sa: Column, cfg: RunConfig) -> Column:
    """Percentage of the sum assured that is reinsured.

    CM riders keep min(S/4, quarter cap) + min(3S/4, three-quarter cap) of the
    doubled sum assured, unrounded; a zero sum assured is a division error. R1LD bases
    cede what exceeds the retention, rounded to six decimals. Everything else is 0.
    """
    s = sa.cast("double")
    quarter = s / 4
    three_quarters = s * 0.75
    q_cap = float(cfg.cm_quarter_cap)
    t_cap = float(cfg.cm_three_quarter_cap)
    kept = F.when(quarter > q_cap, F.lit(q_cap)).otherwise(quarter) + F.when(
        three_quarters > t_cap, F.lit(t_cap)
    ).otherwise(three_quarters)
    cm_share = F.lit(100.0) * (F.lit(1.0) - kept / (s * 2))
    retention = F.lit(cfg.r1ld_retention)
    r1_share = F.round((sa - retention) * 100 / sa, 6).cast("double")
    return (
        F.when(plan_family(product) == "CM", cm_share)
        .when(product != "R1LD", F.lit(0.0))
        .when(sa > retention, r1_share)
        .otherwise(F.lit(0.0))
        .cast("double")
    )
