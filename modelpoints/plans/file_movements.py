"""How each product file grew or shrank, with changes of the product lookup told apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions import dates
from modelpoints.functions.codes import SAVINGS_PLAN, normalise_codes
from modelpoints.operators.filters import exclude_plans, in_force
from modelpoints.operators.lookups import with_distributor
from modelpoints.plans.movements import TOTAL, next_month
from modelpoints.plans.sql import NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, with_ctes
from modelpoints.schemas import LOOKUP_CODE_COLUMNS
from modelpoints.sources import load_lookups, read_snapshot, read_table
from modelpoints.sources.tables import bounded_broadcast

_KEY = ("packcode", "product", "dist")
MOST_MONTHS = 10_000


def lookup_of_months(history: DataFrame, months: DataFrame) -> DataFrame:
    """The product lookup as it stood at the end of each month: of every key the latest
    versions, with the month as ``lookup_month``."""
    month_end = F.last_day(F.to_date(F.col("period").cast("string"), "yyyyMM"))
    latest = Window.partitionBy("period", *_KEY).orderBy(F.desc("valid_from"))
    return (
        history.join(bounded_broadcast(months, MOST_MONTHS), F.col("valid_from") <= month_end)
        .withColumn("version", F.rank().over(latest))
        .where("version = 1")
        .select(F.col("period").alias("lookup_month"), *_KEY, "prod_name", "prod_name_repriced")
    )


def file_movements(cov: DataFrame, dist_model: DataFrame, history: DataFrame, months: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per month and file name: rows and sums assured at the month before (opening), what the
    new lookup alone changes, what the new extract changes, and this month's (closing).

    Coverages are first counted by what decides their file name, so the three counts read the
    extract once and join a table whose size depends on the products, not on the policies.
    """
    counted = cov.groupBy(
        "period", "partner", "packcode", "plan",
        (dates.parse_yyyymmdd(F.col("doi")) >= dates.date_lit(cfg.repricing_date)).alias("repriced"),
    ).agg(F.count("*").alias("rows"), F.sum(F.coalesce("cur_sa", F.lit(0))).cast(TOTAL).alias("sa"))
    following = next_month(F.col("period"))
    compared = months.join(months.select(following.alias("period")), "period", "left_semi")
    uses = {"opening": (following, F.col("period")), "relabelled": (following, following), "closing": (F.col("period"),) * 2}
    used = reduce(DataFrame.union, [
        counted.select(
            month.alias("month"), lookup.alias("lookup_month"), F.lit(use).alias("use"),
            "partner", "packcode", "plan", "repriced", "rows", "sa",
        )
        for use, (month, lookup) in uses.items()
    ])
    placed = with_distributor(used.join(compared.select(F.col("period").alias("month")), "month", "left_semi"), dist_model)
    names = lookup_of_months(history, months).withColumnsRenamed({"packcode": "_packcode", "dist": "_dist", "lookup_month": "_month"})
    same = (
        (F.col("lookup_month") == F.col("_month")) & (F.col("packcode") == F.col("_packcode"))
        & (F.col("plan") == F.col("product")) & (F.col("dist") == F.col("_dist"))
    )
    name = F.when(F.col("repriced"), F.col("prod_name_repriced")).when(~F.col("repriced"), F.col("prod_name"))
    totals = placed.join(names, same, "left").groupBy(F.col("month").alias("period"), name.alias("filename")).agg(
        *[
            F.sum(F.when(F.col("use") == use, F.col(c)).otherwise(0)).alias(f"{use}_{c}")
            for use in uses for c in ("rows", "sa")
        ]
    )

    def changes(c: str, kind: str) -> list[Column]:
        was, relabelled, now = (F.col(f"{use}_{c}") for use in uses)
        return [
            was.cast(kind).alias(f"opening_{c}"), (relabelled - was).cast(kind).alias(f"lookup_change_{c}"),
            (now - relabelled).cast(kind).alias(f"data_change_{c}"), now.cast(kind).alias(f"closing_{c}"),
        ]

    return totals.select("period", "filename", *changes("rows", "bigint"), *changes("sa", TOTAL))


def product_file_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement of every product file since the month before, for all months that have one."""
    cfg = RunConfig()
    extract = read_snapshot(spark, tables_dir)
    history = normalise_codes(read_table(spark, tables_dir, "ul_model_history"), LOOKUP_CODE_COLUMNS["ul_model"])
    cov = exclude_plans(in_force(extract), [SAVINGS_PLAN])
    dist_model = load_lookups(spark, tables_dir, cfg.broadcast_max_rows).dist_model
    return file_movements(
        cov, dist_model, bounded_broadcast(history, cfg.broadcast_max_rows), extract.select("period").distinct(), cfg
    )


PRODUCT_FILE_MOVEMENT_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, """
months AS (SELECT DISTINCT period, CASE WHEN period % 100 = 12 THEN period + 89 ELSE period + 1 END AS following
           FROM struc_ul),
history AS (
  SELECT upper(rtrim(packcode)) AS packcode, upper(rtrim(product)) AS product, upper(rtrim(dist)) AS dist,
    prod_name, prod_name_repriced, valid_from FROM ul_model_history),
versions AS (
  SELECT m.period AS lookup_month, h.* FROM history h JOIN months m
    ON h.valid_from <= last_day(strptime(CAST(m.period AS VARCHAR), '%Y%m'))
  QUALIFY rank() OVER (PARTITION BY m.period, packcode, product, dist ORDER BY valid_from DESC) = 1),
scope AS (SELECT * FROM cov_all WHERE ppstat = 'IF' AND plan <> 'R7SD'),
uses AS (
  SELECT m.following AS month, m.period AS lookup_month, 'opening' AS use, s.* FROM scope s JOIN months m ON s.period = m.period
  UNION ALL
  SELECT m.following, m.following, 'relabelled', s.* FROM scope s JOIN months m ON s.period = m.period
  UNION ALL
  SELECT s.period, s.period, 'closing', s.* FROM scope s WHERE s.period IN (SELECT following FROM months)),
named AS (
  SELECT u.month, u.use, coalesce(u.cur_sa, 0) AS sa,
    CASE WHEN strptime(CAST(CAST(u.doi AS INTEGER) AS VARCHAR), '%Y%m%d') < DATE '2018-05-15' THEN v.prod_name
         WHEN u.doi IS NOT NULL THEN v.prod_name_repriced END AS filename
  FROM uses u LEFT JOIN dm ON u.partner = dm.partner
  LEFT JOIN versions v ON v.lookup_month = u.lookup_month AND v.packcode = u.packcode AND v.product = u.plan AND v.dist = dm.dist
  WHERE u.month IN (SELECT period FROM months)),
totals AS (
  SELECT month AS period, filename,
    count(*) FILTER (WHERE use = 'opening') AS r1, count(*) FILTER (WHERE use = 'relabelled') AS r2,
    count(*) FILTER (WHERE use = 'closing') AS r3, coalesce(sum(sa) FILTER (WHERE use = 'opening'), 0) AS s1,
    coalesce(sum(sa) FILTER (WHERE use = 'relabelled'), 0) AS s2, coalesce(sum(sa) FILTER (WHERE use = 'closing'), 0) AS s3
  FROM named GROUP BY month, filename)""") + """
SELECT period, filename, r1 AS opening_rows, r2 - r1 AS lookup_change_rows, r3 - r2 AS data_change_rows, r3 AS closing_rows,
  s1 AS opening_sa, s2 - s1 AS lookup_change_sa, s3 - s2 AS data_change_sa, s3 AS closing_sa
FROM totals"""
