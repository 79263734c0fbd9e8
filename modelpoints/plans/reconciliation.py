"""Where the rows and sums assured of the model points come from, step by step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions.amounts import round_whole
from modelpoints.functions.codes import PROTECTION_PLAN, SAVINGS_PLAN
from modelpoints.operators.commission import tier_row_counts
from modelpoints.operators.filters import in_force
from modelpoints.operators.lookups import with_channel, with_distributor, with_product_model
from modelpoints.plans.policy_reports import COMMISSION_PACKAGES_SQL
from modelpoints.plans.sql import EXTRACT_COLUMNS_SQL, NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, with_ctes
from modelpoints.sources import Lookups, load_lookups, read_snapshot

TOTAL = "decimal(28,2)"


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows, rows with a sum assured, and its total, per key and plan."""
    sa = round_whole(F.col("cur_sa"))
    return rows.groupBy(*keys, "plan").agg(
        F.count("*").alias("rows"), F.count("cur_sa").alias("known"), F.coalesce(F.sum(sa), F.lit(0)).cast(TOTAL).alias("sa")
    )


def _stage(name: str, counted: DataFrame) -> DataFrame:
    return counted.groupBy("plan").agg(F.sum("rows").alias("rows"), F.sum("sa").alias("sa")).select(
        F.lit(name).alias("stage"), "plan", F.col("rows").cast("bigint").alias("rows"), F.col("sa").cast(TOTAL).alias("sum_assured")
    )


def reconcile(cov: DataFrame, lk: Lookups, cfg: RunConfig) -> DataFrame:
    """(stage, plan, rows, sum_assured) from the extract's distinct rows to the model points.

    Stages: extract (without copies), repeats, lookups, tiers, points. Only the joins to the
    small lookups multiply rows; from then on, counts and totals per policy and plan give what
    the tiers and the savings merge make of them.
    """
    distinct = cov.drop("extracted_at").distinct()
    joined = with_channel(with_product_model(with_distributor(cov, lk.dist_model), lk.ul_model), lk.spcode)
    looked_up = _counted(joined, "period", "polno")
    tiers = tier_row_counts(cov, cfg)
    factor = F.coalesce("tier_rows", F.lit(1))
    tiered = looked_up.join(tiers, ["period", "polno"], "left").select(
        "period", "polno", "plan", *[(F.col(c) * factor).alias(c) for c in ("rows", "known", "sa")]
    )
    policy = Window.partitionBy("period", "polno")
    savings = {c: F.sum(F.when(F.col("plan") == SAVINGS_PLAN, F.col(c))).over(policy) for c in ("rows", "sa")}
    merged = tiered.withColumns({"_rows": savings["rows"], "_sa": savings["sa"]}).where(F.col("plan") != SAVINGS_PLAN)
    paired = (F.col("plan") == PROTECTION_PLAN) & F.col("_rows").isNotNull()
    points = merged.select(
        "plan",
        F.when(paired, F.col("rows") * F.col("_rows")).otherwise(F.col("rows")).alias("rows"),
        F.when(paired, F.col("sa") * F.col("_rows") + F.col("known") * F.col("_sa")).otherwise(F.col("sa")).alias("sa"),
    )
    stages = {
        "extract": _counted(distinct), "repeats": _counted(cov), "lookups": looked_up, "tiers": tiered, "points": points,
    }
    return reduce(DataFrame.union, [_stage(name, counted) for name, counted in stages.items()])


def source_to_points_reconciliation(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """What repeats, lookups, commission tiers and the savings merge each add or remove
    between the month's extract and its model points, per plan."""
    cov = in_force(read_snapshot(spark, tables_dir, period))
    return reconcile(cov, load_lookups(spark, tables_dir), RunConfig(period=period))


SOURCE_TO_POINTS_RECONCILIATION_SQL = with_ctes(
    NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, f"""
rounded AS (SELECT row_number() OVER () AS id, polno, plan, packcode, partner, round(cur_sa, 0) AS sa FROM cov),
looked_up AS (
  SELECT r.* FROM rounded r LEFT JOIN dm ON r.partner = dm.partner
  LEFT JOIN um ON r.packcode = um.packcode AND r.plan = um.product AND dm.dist = um.dist
  LEFT JOIN sp ON dm.dist = sp.dist),
tier_rows AS ({COMMISSION_PACKAGES_SQL}),
tiered AS (SELECT l.* FROM looked_up l LEFT JOIN tier_rows t ON l.polno = t.polno),
savings AS (SELECT polno, sa FROM tiered WHERE plan = 'R7SD'),
points AS (
  SELECT p.plan, p.sa + coalesce(s.sa, 0) AS sa
  FROM tiered p LEFT JOIN savings s ON p.polno = s.polno AND p.plan = 'R7PD' WHERE p.plan <> 'R7SD'),
stages AS (
  SELECT 'extract' AS stage, plan, round(cur_sa, 0) AS sa
  FROM (SELECT DISTINCT {EXTRACT_COLUMNS_SQL.replace(", extracted_at", "")} FROM cov)
  UNION ALL SELECT 'repeats', plan, sa FROM rounded
  UNION ALL SELECT 'lookups', plan, sa FROM looked_up
  UNION ALL SELECT 'tiers', plan, sa FROM tiered
  UNION ALL SELECT 'points', plan, sa FROM points)""",
) + """
SELECT stage, plan, count(*) AS "rows", CAST(coalesce(sum(sa), 0) AS DECIMAL(28,2)) AS sum_assured
FROM stages GROUP BY stage, plan"""
