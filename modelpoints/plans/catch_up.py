"""Stored model points brought up to date after late and re-extracted rows.

Next to the model points lies a fingerprint of every policy's coverage rows. A catch-up compares
it with the extract, builds only the policies that differ, and replaces the parts of the table
that hold them. It can be stopped and started again: fingerprints are stored last.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.operators import KEYS
from modelpoints.operators.changes import changed_policies, policy_bucket, policy_fingerprints
from modelpoints.operators.filters import in_force
from modelpoints.plans.model_points import MODEL_POINTS_ALL_PERIODS_SQL, build_model_points, store_policy_tables
from modelpoints.plans.movements import TOTAL, next_month
from modelpoints.plans.sql import NORMALISED_EXTRACT_CTE, with_ctes
from modelpoints.session import run_dir
from modelpoints.sources import (
    load_lookups,
    read_snapshot,
    read_table,
    replace_partitions,
    write_new_table,
    write_partitioned,
    write_replacing,
)
from modelpoints.sources.tables import bounded_broadcast

# Each month's policies are spread over this many parts, which are replaced as a whole.
BUCKETS = 16


def is_late(day: int = 8) -> Column:
    """Whether a row landed on or after ``day`` (UTC) of the month after its period."""
    after = next_month(F.col("period"))
    limit = F.make_date(F.floor(after / 100).cast("int"), after % 100, F.lit(day))
    return F.unix_micros("extracted_at") >= F.unix_date(limit).cast("long") * 86_400_000_000


class StoredModelPoints:
    """Model points of every month in ``folder``, with the fingerprints they were built from.

    ``tables_dir`` holds the lookups and valuation dates. A change there needs a new ``build``,
    since fingerprints cover the coverage rows only.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str, cfg: RunConfig = RunConfig()):
        self.spark, self.cfg = spark, cfg
        self.lookups = load_lookups(spark, tables_dir, cfg.broadcast_max_rows)
        self.val_date = read_table(spark, tables_dir, "val_date")
        self.points_path, self.prints_path = os.path.join(folder, "model_points"), os.path.join(folder, "fingerprints")

    def points(self) -> DataFrame:
        return self.spark.read.parquet(self.points_path)

    def _built(self, cov: DataFrame) -> DataFrame:
        lk = self.lookups
        built = build_model_points(
            cov, lk.dist_model, lk.spcode, lk.ul_model, self.val_date, self.cfg, keep_period=True,
            tables=store_policy_tables(cov, self.cfg),
        )
        return built.withColumn("bucket", policy_bucket(F.col("polno"), BUCKETS))

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run_dir(self.spark, "catch_up"), name)
        write_new_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def build(self, extract: DataFrame) -> None:
        """Store the model points of all in-force rows of ``extract``."""
        cov = in_force(extract)
        write_partitioned(self._built(cov), self.points_path, ["period", "bucket"])
        write_replacing(policy_fingerprints(cov), self.prints_path)

    def catch_up(self, extract: DataFrame) -> DataFrame:
        """Make the table equal to a build from ``extract``; returns the changed policies."""
        cov = in_force(extract)
        prints = self._staged(policy_fingerprints(cov), "fingerprints")
        changed = self._staged(changed_policies(prints, self.spark.read.parquet(self.prints_path)), "changed")
        parts = changed.select("period", policy_bucket(F.col("polno"), BUCKETS).alias("bucket")).distinct()
        touched = parts.collect()
        if touched:
            few = bounded_broadcast(changed, self.cfg.broadcast_max_rows)
            rebuilt = self._built(cov.join(few, list(KEYS), "left_semi"))
            kept = self.points().join(F.broadcast(parts), ["period", "bucket"], "left_semi").join(few, list(KEYS), "left_anti")
            replace_partitions(self._staged(rebuilt.unionByName(kept), "parts"), self.points_path, touched)
            write_replacing(prints, self.prints_path)
        return changed


def _totals(points: DataFrame, policies: DataFrame, when: str) -> DataFrame:
    return points.join(policies, list(KEYS), "left_semi").groupBy(*KEYS).agg(
        F.count("*").alias(f"points_{when}"), F.sum("sum_assured").cast(TOTAL).alias(f"sa_{when}")
    )


def model_point_catch_up(spark: SparkSession, tables_dir: str, late_from_day: int = 8) -> DataFrame:
    """Build every month's model points from the rows that came in time, catch up with the late
    ones, and return what changed for each policy with late in-force rows."""
    folder = run_dir(spark, "model_point_catch_up")
    extract = read_snapshot(spark, tables_dir)
    late = is_late(late_from_day)
    stored = StoredModelPoints(spark, tables_dir, folder)
    stored.build(extract.where(~late))
    late_rows = in_force(extract).where(late).groupBy(*KEYS).agg(F.count("*").alias("late_rows"))
    path = os.path.join(folder, "before")
    write_new_table(_totals(stored.points(), late_rows, "before"), path)
    stored.catch_up(extract)
    return (
        late_rows.join(spark.read.parquet(path), list(KEYS), "left")
        .join(_totals(stored.points(), late_rows, "after"), list(KEYS), "left")
        .select(
            *KEYS, "late_rows", F.coalesce("points_before", F.lit(0)).alias("points_before"),
            F.coalesce("points_after", F.lit(0)).alias("points_after"), "sa_before", "sa_after",
        )
    )


_LATE_SQL = """extracted_at >= strptime(CAST(period AS VARCHAR) || '08', '%Y%m%d') + INTERVAL 1 MONTH"""

MODEL_POINT_CATCH_UP_SQL = with_ctes(
    NORMALISED_EXTRACT_CTE,
    f"late AS (SELECT period, polno, count(*) AS late_rows FROM cov_all WHERE ppstat = 'IF' AND {_LATE_SQL} GROUP BY ALL)",
    *[
        f"""{when} AS (SELECT period, polno, count(*) AS points, sum(sum_assured) AS sa
          FROM ({MODEL_POINTS_ALL_PERIODS_SQL.replace("FROM struc_ul", f"FROM struc_ul WHERE {rows}")}) GROUP BY ALL)"""
        for when, rows in (("before", f"NOT ({_LATE_SQL})"), ("after", "true"))
    ],
) + """
SELECT period, polno, late_rows, coalesce(b.points, 0) AS points_before, coalesce(a.points, 0) AS points_after,
  CAST(b.sa AS DECIMAL(28,2)) AS sa_before, CAST(a.sa AS DECIMAL(28,2)) AS sa_after
FROM late LEFT JOIN before b USING (period, polno) LEFT JOIN after a USING (period, polno)"""
