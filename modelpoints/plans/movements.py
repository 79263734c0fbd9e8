"""How the in-force portfolio moves from one month of the extract to the next.

Both reports first reduce the extract to one small row per policy (or policy and plan) and
month with a partial aggregation, so a policy with very many rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.operators.filters import IN_FORCE, in_force
from modelpoints.plans.sql import NORMALISED_EXTRACT_CTE, with_ctes
from modelpoints.sources import read_snapshot
from modelpoints.sources.tables import bounded_broadcast

TOTAL = "decimal(28,2)"


def next_month(period: Column) -> Column:
    """The calendar month after ``period`` (yyyymm)."""
    return F.when(period % 100 == 12, period + 89).otherwise(period + 1).cast("int")


def _months(extract: DataFrame) -> DataFrame:
    return extract.select("period").distinct()


def in_force_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and plan: the in-force sum assured of the month before, what entered, left
    and changed since, and this month's, for months whose previous month is in the extract.

    Every policy's total counts once as this month's closing value and once as the next
    month's opening value, so one aggregation replaces a join of consecutive months.
    """
    extract = read_snapshot(spark, tables_dir)
    totals = in_force(extract).groupBy("period", "polno", "plan").agg(
        F.sum(F.coalesce("cur_sa", F.lit(0))).cast(TOTAL).alias("sa")
    )
    closing = totals.select("period", "polno", "plan", F.col("sa").alias("closing"), F.lit(None).cast(TOTAL).alias("opening"))
    opening = totals.select(
        next_month(F.col("period")).alias("period"), "polno", "plan", F.lit(None).cast(TOTAL).alias("closing"),
        F.col("sa").alias("opening"),
    )
    pairs = closing.union(opening).groupBy("period", "polno", "plan").agg(
        F.max("opening").alias("opening"), F.max("closing").alias("closing")
    )
    months = _months(extract)
    compared = months.join(months.select(next_month(F.col("period")).alias("period")), "period", "left_semi")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)

    was, now = F.col("opening"), F.col("closing")
    return (
        pairs.join(bounded_broadcast(compared, RunConfig().broadcast_max_rows), "period", "left_semi")
        .groupBy("period", "plan")
        .agg(
            total(was).alias("opening_sa"),
            total(F.when(was.isNull(), now)).alias("entered_sa"),
            total(F.when(now.isNull(), was)).alias("left_sa"),
            total(now - was).alias("changed_sa"),
            total(now).alias("closing_sa"),
        )
    )


_COMPARED_MONTHS_CTE = """
months AS (
  SELECT DISTINCT period, CASE WHEN period % 100 = 12 THEN period + 89 ELSE period + 1 END AS following
  FROM struc_ul
),
steps AS (SELECT period, following FROM months WHERE following IN (SELECT period FROM months))
"""

IN_FORCE_ROLL_FORWARD_SQL = with_ctes(NORMALISED_EXTRACT_CTE, _COMPARED_MONTHS_CTE, """
totals AS (
  SELECT period, polno, plan, sum(coalesce(cur_sa, 0)) AS sa FROM cov_all WHERE ppstat = 'IF' GROUP BY ALL
),
was AS (SELECT s.following AS period, polno, plan, sa FROM totals t JOIN steps s ON t.period = s.period),
now AS (SELECT t.period, polno, plan, sa FROM totals t JOIN steps s ON t.period = s.following),
pairs AS (
  SELECT coalesce(n.period, w.period) AS period, coalesce(n.plan, w.plan) AS plan, w.sa AS was, n.sa AS now
  FROM now n FULL JOIN was w
    ON n.period = w.period AND n.polno = w.polno AND n.plan IS NOT DISTINCT FROM w.plan
)""") + """
SELECT period, plan, coalesce(sum(was), 0) AS opening_sa,
  coalesce(sum(now) FILTER (WHERE was IS NULL), 0) AS entered_sa,
  coalesce(sum(was) FILTER (WHERE now IS NULL), 0) AS left_sa,
  coalesce(sum(now - was), 0) AS changed_sa, coalesce(sum(now), 0) AS closing_sa
FROM pairs GROUP BY period, plan"""


def policy_exit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, policy duration in years and status a month later: the in-force policies
    and their share of all with that month and duration.

    Covers months whose next month is in the extract. A policy without rows in the next
    month has a null status there, one without an entry date a null duration.
    """
    extract = read_snapshot(spark, tables_dir)
    live = F.col("ppstat") == IN_FORCE
    policies = extract.groupBy("period", "polno").agg(
        F.coalesce(F.max(live), F.lit(False)).alias("live"),
        F.min(F.when(live, F.col("doi"))).cast("int").alias("entry"),
        F.min("ppstat").alias("status"),
    )
    months = _months(extract)
    compared = months.withColumn("following", next_month(F.col("period"))).join(
        months.select(F.col("period").alias("following")), "following", "left_semi"
    )
    later = policies.select(
        F.col("period").alias("following"), "polno",
        F.when(F.col("live"), F.lit(IN_FORCE)).otherwise(F.col("status")).alias("next_status"),
    )
    month_end = F.last_day(F.to_date(F.col("period").cast("string"), "yyyyMM"))
    not_reached = F.col("entry") % 10000 > F.month(month_end) * 100 + F.day(month_end)
    duration = F.floor(F.col("period") / 100) - F.floor(F.col("entry") / 10000) - not_reached.cast("int")
    counted = (
        policies.where("live")
        .join(bounded_broadcast(compared, RunConfig().broadcast_max_rows), "period")
        .join(later, ["following", "polno"], "left")
        .groupBy("period", duration.cast("int").alias("duration"), "next_status")
        .agg(F.count("*").alias("policies"))
    )
    everyone = F.sum("policies").over(Window.partitionBy("period", "duration"))
    return counted.withColumn("rate", F.col("policies") / everyone)


POLICY_EXIT_RATES_SQL = with_ctes(NORMALISED_EXTRACT_CTE, _COMPARED_MONTHS_CTE, """
live AS (
  SELECT period, polno, CAST(min(doi) AS INTEGER) AS entry FROM cov_all WHERE ppstat = 'IF' GROUP BY ALL
),
statuses AS (
  SELECT period, polno, CASE WHEN bool_or(ppstat = 'IF') THEN 'IF' ELSE min(ppstat) END AS next_status
  FROM cov_all GROUP BY period, polno
),
aged AS (
  SELECT l.period, n.next_status, l.period // 100 - l.entry // 10000 - CASE WHEN l.entry % 10000 >
    CAST(strftime(last_day(strptime(CAST(l.period AS VARCHAR), '%Y%m')), '%m%d') AS INTEGER)
    THEN 1 ELSE 0 END AS duration
  FROM live l JOIN steps s ON l.period = s.period
  LEFT JOIN statuses n ON n.period = s.following AND n.polno = l.polno
),
counted AS (SELECT period, duration, next_status, count(*) AS policies FROM aged GROUP BY ALL)""") + """
SELECT period, duration, next_status, policies,
  policies / sum(policies) OVER (PARTITION BY period, duration) AS rate
FROM counted"""
