"""Volume and premium monitoring of the extract with mergeable sketches.

HyperLogLog++ counts of distinct policies and quantile summaries of premiums are
partial aggregations: each task builds a small sketch and only sketches are shuffled,
so a distributor or plan holding a large share of the rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.functions import amounts, codes
from modelpoints.operators.filters import in_force
from modelpoints.sources import load_lookups, read_snapshot
from modelpoints.sources.tables import bounded_broadcast

# Relative standard deviation of the distinct-count sketch; 0.01 keeps estimates well
# inside a 5% error.
DISTINCT_RSD = 0.01
# Largest partner-to-distributor table that is broadcast; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000
# Accuracy of the quantile sketch: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_policies_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct in-force policies per month and distributor."""
    lk = load_lookups(spark, tables_dir)
    cov = in_force(read_snapshot(spark, tables_dir)).select("period", "polno", "partner")
    dm = bounded_broadcast(lk.dist_model.select("partner", "dist").distinct(), BROADCAST_MAX_ROWS)
    joined = cov.join(dm, "partner", "left")
    return joined.groupBy("period", "dist").agg(
        F.approx_count_distinct("polno", DISTINCT_RSD).cast("double").alias("policies_est")
    )


def approx_premium_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 99th percentile of annualised premium per month and plan."""
    cov = in_force(read_snapshot(spark, tables_dir)).where(F.col("plan").isNotNull())
    ap = amounts.modal_total(F.col("op"), F.col("ehp"), F.col("eop")) * codes.premium_frequency(
        F.col("mode"), F.col("plan")
    )
    q = (
        cov.select("period", "plan", ap.cast("double").alias("ap"))
        .where(F.col("ap").isNotNull())
        .groupBy("period", "plan")
        .agg(F.percentile_approx("ap", [0.5, 0.99], QUANTILE_ACCURACY).alias("q"))
    )
    return q.select("period", "plan", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
