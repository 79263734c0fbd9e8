"""What another premium allocation limit or reinsurance retention would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions import amounts
from modelpoints.functions.codes import SAVINGS_PLAN
from modelpoints.operators.filters import exclude_plans, in_force
from modelpoints.operators.running import with_running_totals
from modelpoints.plans.lookup_reports import ALLOCATION_RATE_SQL, allocation_rate
from modelpoints.plans.sql import NORMALISED_EXTRACT_CTE, with_ctes
from modelpoints.sources import read_snapshot

TOTAL = "decimal(28,2)"


def side_changes(rows: DataFrame) -> DataFrame:
    """For every amount as a new limit, what is on another side of it than of the present limit.

    ``rows`` has rule, polno, amount, present (the present limit) and low_at_limit: whether an
    amount equal to the limit is on its low side. Rows are sorted outwards from the present
    limit, once for each direction; whatever lies on the way to a new limit changes side, so
    running totals give the counts for all limits in one pass. A policy counts at its nearest
    amount in either direction.
    """
    above = (F.col("amount") > F.col("present")) | ((F.col("amount") == F.col("present")) & ~F.col("low_at_limit"))
    placed = rows.where(F.col("amount").isNotNull()).select(
        "rule", "polno", "amount", "low_at_limit", above.alias("above"), F.abs(F.col("amount") - F.col("present")).alias("way")
    )
    keys = ["rule", "low_at_limit", "above", "way", "amount"]
    by_policy = placed.groupBy("rule", "low_at_limit", "above", "polno").agg(
        F.min(F.struct("way", "amount")).alias("nearest")
    ).select("rule", "low_at_limit", "above", "nearest.way", "nearest.amount", F.lit(1).alias("policies"), F.lit(0).alias("rows"))
    counted = (
        placed.select(*keys, F.lit(0).alias("policies"), F.lit(1).alias("rows"))
        .union(by_policy.select(*keys, "policies", "rows"))
        .groupBy(*keys)
        .agg(F.sum("policies").alias("policies"), F.sum("rows").alias("rows"))
        .withColumn("total", (F.col("amount") * F.col("rows")).cast(TOTAL))
    )
    sums = {f"{c}_on_way": F.col(c) for c in ("policies", "rows", "total")}
    summed = with_running_totals(counted, ["rule", "above"], [F.col("way")], sums)
    # The new limit's own rows change side only when they end up beyond it.
    crossed = F.col("above") == F.col("low_at_limit")

    def changed(name: str):
        return F.col(f"{name}_on_way") - F.when(crossed, F.lit(0)).otherwise(F.col(name))

    present = F.col("way") == 0
    return summed.select(
        "rule",
        F.col("amount").cast("decimal(18,2)").alias("new_limit"),
        *[
            F.when(present, F.lit(0)).otherwise(changed(name)).cast(kind).alias(alias)
            for name, alias, kind in (
                ("policies", "policies_changed", "bigint"), ("rows", "rows_changed", "bigint"), ("total", "amount_changed", TOTAL),
            )
        ],
    )


def threshold_sensitivity(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Policies, rows and amounts that change side for any other allocation limit (annual
    premiums; low below the limit) or reinsurance retention (sums assured; low up to it)."""
    cfg = RunConfig(period=period)
    rates = exclude_plans(allocation_rate(spark, tables_dir, period), [SAVINGS_PLAN])
    exempt = F.col("filename").eqNullSafe(F.lit(cfg.allocation_exempt_product))
    allocation = rates.where(~exempt).select(
        F.lit("allocation").alias("rule"), "polno", F.col("annual_prem").alias("amount"),
        F.lit(cfg.allocation_threshold).alias("present"), F.lit(False).alias("low_at_limit"),
    )
    cov = in_force(read_snapshot(spark, tables_dir, period))
    reinsurance = cov.where(F.col("plan") == "R1LD").select(
        F.lit("reinsurance").alias("rule"), "polno", amounts.round_whole(F.col("cur_sa")).alias("amount"),
        F.lit(cfg.r1ld_retention).alias("present"), F.lit(True).alias("low_at_limit"),
    )
    return side_changes(allocation.union(reinsurance))


THRESHOLD_SENSITIVITY_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f""",
allocated AS (SELECT polno, annual_prem AS amount FROM ({ALLOCATION_RATE_SQL})
              WHERE plan <> 'R7SD' AND filename IS DISTINCT FROM 'U_SULT' AND annual_prem IS NOT NULL),
retained AS (SELECT polno, round(cur_sa, 0) AS amount FROM cov WHERE plan = 'R1LD' AND cur_sa IS NOT NULL),
changes AS (
  SELECT 'allocation' AS rule, l.amount AS new_limit, a.polno, a.amount
  FROM (SELECT DISTINCT amount FROM allocated) l LEFT JOIN allocated a ON (a.amount < l.amount) <> (a.amount < 500000)
  UNION ALL
  SELECT 'reinsurance', l.amount, a.polno, a.amount
  FROM (SELECT DISTINCT amount FROM retained) l LEFT JOIN retained a ON (a.amount <= l.amount) <> (a.amount <= 2500000))
SELECT rule, CAST(new_limit AS DECIMAL(18,2)) AS new_limit, count(DISTINCT polno) AS policies_changed,
  count(polno) AS rows_changed, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_changed
FROM changes GROUP BY rule, new_limit""".replace("\n,\n", ",\n")
