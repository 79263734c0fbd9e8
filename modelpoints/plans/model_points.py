"""The model-point build: in-force coverages of one month (or many) to the 53-column
table the actuarial projection reads, plus the new-business extract and the
month-end run that stores every output.

The build is one lazy plan. Lookups are broadcast (after a size check); the
per-policy tables (commission tiers, base sums assured, savings parts) are
aggregated or filtered before their shuffle, and the coverage rows meet them in a
single join on ``(period, polno)`` that splits hot policies; the savings merge is
part of that join, so it adds no shuffle of its own.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions.codes import PROTECTION_PLAN, SAVINGS_PLAN
from modelpoints.operators import KEYS
from modelpoints.operators.filters import in_force
from modelpoints.operators.layout import finish_model_points
from modelpoints.operators.savings import MERGED_MEASURES, SPLIT_MEASURES
from modelpoints.operators.valuation import policy_summary, policy_tables, stage_and_enrich
from modelpoints.plans.sql import (
    DATE_PARTS_CTE,
    LEGACY_AGE_SQL,
    NORMALISED_EXTRACT_CTE,
    NORMALISED_LOOKUPS_CTE,
    PREM_FREQ_SQL,
    with_ctes,
)
from modelpoints.schemas import VAL_DATE
from modelpoints.sources import load_lookups, read_snapshot, read_table


def build_model_points(
    extract: DataFrame,
    dist_model: DataFrame,
    spcode: DataFrame,
    ul_model: DataFrame,
    val_date: DataFrame,
    cfg: RunConfig = RunConfig(),
    keep_period: bool = False,
    tables: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Model points of every month in ``extract`` (normalised codes), each month with
    its own valuation date. Out-of-force rows are dropped here. ``tables`` are the stored
    commission tiers and base sums assured; without them they are derived in the plan."""
    enriched = stage_and_enrich(in_force(extract), dist_model, spcode, ul_model, val_date, cfg, tables)
    return finish_model_points(enriched, cfg, keep_period)


def store_policy_tables(cov: DataFrame, cfg: RunConfig = RunConfig()) -> tuple[DataFrame, DataFrame]:
    """Store the commission tiers and base sums assured of the in-force rows ``cov`` in a run
    folder and return both tables. The build joins them several times, so it reads two
    narrow tables instead of deriving them from the extract at each use."""
    from modelpoints.session import run_dir
    from modelpoints.sources.sinks import write_new_table

    folder = run_dir(cov.sparkSession, "policy_tables")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        write_new_table(df, path)
        return cov.sparkSession.read.schema(df.schema).parquet(path)

    tiers, base_sa = policy_tables(cov, stored(policy_summary(cov, cfg), "policy_summary"), cfg)
    return stored(tiers, "commission_packages"), base_sa


def new_business(model_points: DataFrame) -> DataFrame:
    """Model points that entered in the valuation year, ordered by product file name
    (nulls first). The further keys let one name span several tasks of the sort."""
    return model_points.where(F.col("nb_ind") == 1).orderBy(
        F.col("filename").asc_nulls_first(), "polno", "product"
    )


def _inputs(spark: SparkSession, tables_dir: str, period: int | None, cfg: RunConfig, dated: bool = True):
    lk = load_lookups(spark, tables_dir, cfg.broadcast_max_rows)
    extract = read_snapshot(spark, tables_dir, period)
    val_date = read_table(spark, tables_dir, "val_date") if dated else spark.createDataFrame([], VAL_DATE)
    if period is not None:
        val_date = val_date.where(F.col("period") == period)
    return extract, lk, val_date


def model_points_for(
    spark: SparkSession, tables_dir: str, period: int | None, cfg: RunConfig = RunConfig(),
    keep_period: bool = False, dated: bool = True,
) -> DataFrame:
    """Model points of one month, or of all when ``period`` is None. Without ``dated`` no
    valuation dates are read, and no point counts as new business."""
    extract, lk, val_date = _inputs(spark, tables_dir, period, cfg, dated)
    return build_model_points(
        extract, lk.dist_model, lk.spcode, lk.ul_model, val_date, cfg, keep_period,
        store_policy_tables(in_force(extract), cfg),
    )


def model_point_build(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """The 53-column in-force model-point table of one month."""
    return model_points_for(spark, tables_dir, period, RunConfig(period=period))


def new_business_extract(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Store the month's new business in order of the product file names and return the
    stored table in that order."""
    from modelpoints.session import run_dir
    from modelpoints.sources.sinks import write_new_table

    path = os.path.join(run_dir(spark, "new_business"), "new_business")
    write_new_table(new_business(model_point_build(spark, tables_dir, period)), path)
    return new_business(spark.read.parquet(path))


def savings_merge(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Merged model points of the month's R7 protection rows: the key fields and the
    nine merged measures with their protection and savings parts."""
    mp = model_point_build(spark, tables_dir, period)
    return mp.where(F.col("product") == PROTECTION_PLAN).select(
        "polno", "product", "package_code", *MERGED_MEASURES,
        *[f"{m}_{p}" for m in SPLIT_MEASURES for p in ("a", "c")],
    )


def protection_savings_split(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """For each merged protection row: the seven split measures, their protection (_a)
    and savings (_c) parts."""
    mp = model_point_build(spark, tables_dir, period)
    cols = []
    for m in SPLIT_MEASURES:
        cols += [m, f"{m}_a", f"{m}_c"]
    return mp.where(F.col("product") == PROTECTION_PLAN).select("polno", "product", *cols)


def model_points_all_periods_to(
    spark: SparkSession, tables_dir: str, path: str, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Build every month of the extract into a month-partitioned table at ``path``;
    months already there and absent from the extract are kept."""
    from modelpoints.sources.sinks import write_partitioned

    from modelpoints.schemas import MODEL_POINT_COLUMNS

    built = model_points_for(spark, tables_dir, None, cfg, keep_period=True)
    write_partitioned(built, path)
    return spark.read.schema(built.schema).parquet(path).select("period", *MODEL_POINT_COLUMNS)


def model_points_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model points of every month, each against its own valuation date, stored in a
    month-partitioned table and read back."""
    from modelpoints.session import run_dir

    path = os.path.join(run_dir(spark, "model_points_all_periods"), "model_points")
    return model_points_all_periods_to(spark, tables_dir, path)


def new_business_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-business model points of every month against its own valuation year."""
    mp = model_points_for(spark, tables_dir, None, RunConfig(), keep_period=True)
    return mp.where(F.col("nb_ind") == 1)


def model_point_totals_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and product: model points and the totals of annual premium, sum
    assured, initial sum assured and unit value, the figures a valuation team
    reconciles against the ledger. Partial aggregation keeps a product with most of
    the rows as cheap as the others."""
    mp = model_points_for(spark, tables_dir, None, RunConfig(), keep_period=True)
    return mp.groupBy("period", "product").agg(
        F.count("*").cast("bigint").alias("model_points"),
        F.sum("annual_prem").alias("annual_prem"),
        F.sum("sum_assured").alias("sum_assured"),
        F.sum("init_sa").alias("init_sa"),
        F.sum("val_units").alias("val_units"),
    )


# What model points have in common that the projection may treat as one.
GROUPING_COLUMNS = (
    "product", "filename", "package_code", "spcode", "sex", "age_at_entry", "entry_year",
    "prem_freq", "pol_term_y", "prem_paybl_y",
)


def grouped_model_points(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """The month's model points compressed for the projection: one row for all of like
    product, person, entry year and terms, with their number and total amounts."""
    totals = [F.sum(c).cast("decimal(28,2)").alias(c) for c in ("annual_prem", "sum_assured", "val_units")]
    points = model_points_for(spark, tables_dir, period, RunConfig(period=period), dated=False)
    return points.groupBy(*GROUPING_COLUMNS).agg(
        F.count("*").alias("init_pols_if"), *totals
    )


def write_model_point_files(model_points: DataFrame, named_path: str, unnamed_path: str) -> None:
    """Store ``model_points`` in one folder per product file name under ``named_path``, and
    those without a name at ``unnamed_path``. Spark gathers each name's rows into files of
    even size, so a name with most of the rows is written by several tasks."""
    from modelpoints.sources.sinks import write_new_table

    named = model_points.where(F.col("filename").isNotNull()).withColumn("file", F.col("filename"))
    named.hint("rebalance", "file").write.mode("errorifexists").partitionBy("file").parquet(named_path)
    write_new_table(model_points.where(F.col("filename").isNull()), unnamed_path)


def model_point_files(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Write the month's model points apart by product file name; returns the control totals
    of each file, read back from storage (a null name stands for the points without one)."""
    from modelpoints.session import run_dir

    folder = run_dir(spark, "model_point_files")
    named, unnamed = os.path.join(folder, "by_file_name"), os.path.join(folder, "without_file_name")
    built = model_point_build(spark, tables_dir, period)
    write_model_point_files(built, named, unnamed)
    read = spark.read.schema(built.schema)
    points = read.parquet(named).select(built.columns).union(read.parquet(unnamed))
    return points.groupBy("filename").agg(
        F.count("*").alias("model_points"), F.sum("sum_assured").cast("decimal(28,2)").alias("sum_assured")
    )


def month_end_run(
    spark: SparkSession, tables_dir: str, out_dir: str, cfg: RunConfig = RunConfig()
) -> dict[str, str]:
    """Run the month end and store each output as a new table under ``out_dir``:
    base sums assured, commission tiers, model points, new business and orphan
    savings. Fails if any of them already exists. Returns the table paths."""
    from modelpoints.operators.savings import orphan_savings
    from modelpoints.sources.sinks import write_new_table

    extract, lk, val_date = _inputs(spark, tables_dir, cfg.period, cfg)
    cov = in_force(extract)
    paths = {
        name: os.path.join(out_dir, name)
        for name in ("base_sum_assured", "commission_packages", "model_points",
                     "new_business", "orphan_savings")
    }
    tiers, base_sa = store_policy_tables(cov, cfg)
    write_new_table(base_sa.drop("period"), paths["base_sum_assured"])
    write_new_table(tiers.drop("period"), paths["commission_packages"])
    mp = build_model_points(
        extract, lk.dist_model, lk.spcode, lk.ul_model, val_date, cfg, tables=(tiers, base_sa)
    )
    write_new_table(mp, paths["model_points"])
    stored = spark.read.parquet(paths["model_points"])
    write_new_table(new_business(stored), paths["new_business"])
    write_new_table(orphan_savings(cov), paths["orphan_savings"])
    return paths


def publish_month_end(
    spark: SparkSession, tables_dir: str, out_dir: str, cfg: RunConfig = RunConfig()
) -> dict[str, str]:
    """Run the month end into a new folder below ``out_dir`` and publish it there.

    The tables become the month's current ones through a single manifest file, written last. A
    run that stops earlier leaves the former tables in place, and can simply be started again.
    Tables of former runs stay until someone removes them.
    """
    folder = os.path.join(out_dir, "tables", f"{cfg.period}-{uuid.uuid4().hex[:12]}")
    paths = month_end_run(spark, tables_dir, folder, cfg)
    manifest = spark.createDataFrame(
        [(cfg.period, time.time_ns(), paths)], "period int, published long, tables map<string, string>"
    )
    manifest.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "manifest"))
    return published_tables(spark, out_dir, cfg.period)


def published_tables(spark: SparkSession, out_dir: str, period: int) -> dict[str, str]:
    """Paths of the month's current tables by name."""
    manifest = spark.read.parquet(os.path.join(out_dir, "manifest")).where(F.col("period") == period)
    return manifest.agg(F.max_by("tables", "published")).first()[0]


def month_end_model_point_run(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Run the whole month end and publish it in a new folder; returns (table, rows) of each
    published table, read back from storage."""
    from modelpoints.session import run_dir

    paths = publish_month_end(spark, tables_dir, run_dir(spark, "month_end"), RunConfig(period=period))
    frames = [
        spark.read.parquet(p).agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name, p in paths.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def invariant_checks(
    model_points: DataFrame, nb: DataFrame, cov: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """(check, checked, failures) for the built model points of one month:

    - new business is a sub-multiset of the model points;
    - each merged measure equals its protection plus savings part;
    - no savings product remains;
    - for policies whose rows are not multiplied by lookups, tiers or savings rows and
      that are not savings-only, and whose rows all carry a sum assured (a null
      protection sum stays null after the merge), the total merged sum assured equals
      the total rounded current sum assured of their in-force rows.
    """
    from modelpoints.functions.amounts import round_whole

    subset = nb.exceptAll(model_points).agg(F.count("*").alias("failures")).select(
        F.lit("new_business_subset").alias("check"),
        F.lit(None).cast("bigint").alias("checked"), "failures",
    )
    # Row checks in one pass: a failure count per check, then one row per check.
    row_checks = {
        f"merged_{m}_equals_parts": ~(F.col(m).eqNullSafe(F.col(f"{m}_a") + F.col(f"{m}_c")))
        for m in SPLIT_MEASURES
    }
    row_checks["no_savings_product"] = F.col("product") == SAVINGS_PLAN
    counted = model_points.agg(
        F.count("*").alias("checked"),
        *[F.count(F.when(cond, 1)).alias(f"_f{i}") for i, cond in enumerate(row_checks.values())],
    )
    per_row = counted.select(
        F.col("checked"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("check"), F.col(f"_f{i}").alias("failures"))
            for i, name in enumerate(row_checks)
        ])),
    ).select("check", "checked", "failures")
    checks = [subset, per_row]
    # Reconciliation of sums assured over policies without fan-out.
    plan = F.col("plan")
    inputs = cov.where(plan.isNotNull()).groupBy("polno").agg(
        F.count(F.when(plan != SAVINGS_PLAN, 1)).alias("n_rows"),
        F.count(F.when(plan == PROTECTION_PLAN, 1)).alias("n_pd"),
        F.count(F.when(plan == SAVINGS_PLAN, 1)).alias("n_sd"),
        F.sum(round_whole(F.col("cur_sa"))).alias("in_sa"),
        F.count(F.when(F.col("cur_sa").isNull(), 1)).alias("n_null_sa"),
    )
    outputs = model_points.groupBy("polno").agg(
        F.count("*").alias("n_mp"), F.sum("sum_assured").alias("out_sa")
    )
    clean = inputs.join(outputs, "polno", "inner").where(
        (F.col("n_mp") == F.col("n_rows"))
        & (F.col("n_sd") <= 1)
        & ((F.col("n_sd") == 0) | (F.col("n_pd") == 1))
        & (F.col("n_null_sa") == 0)
    )
    checks.append(
        clean.agg(
            F.count("*").alias("checked"),
            F.count(F.when(~F.col("in_sa").eqNullSafe(F.col("out_sa")), 1)).alias("failures"),
        ).select(F.lit("sum_assured_reconciles").alias("check"), "checked", "failures")
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select("check", F.col("checked").cast("bigint"), F.col("failures").cast("bigint"))


def model_point_invariants(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Invariant checks of the month's model points; every ``failures`` should be 0.

    The model points are stored once in a run folder and every check reads the stored
    table, so the build runs once however many checks there are."""
    from modelpoints.session import run_dir
    from modelpoints.sources.sinks import write_new_table

    cfg = RunConfig(period=period)
    folder = run_dir(spark, "model_point_invariants")
    path, nb_path = os.path.join(folder, "model_points"), os.path.join(folder, "new_business")
    write_new_table(model_point_build(spark, tables_dir, period), path)
    mp = spark.read.parquet(path)
    write_new_table(new_business(mp), nb_path)
    cov = in_force(read_snapshot(spark, tables_dir, period))
    return invariant_checks(mp, spark.read.parquet(nb_path), cov, cfg)


# Model points stated in SQL (DuckDB dialect): every in-force coverage except savings
# rows and rows without a plan, staged with the legacy rounding, joined to the three
# lookups, the policy's tier rows and its base sum assured, with each protection row
# meeting every (equally fanned-out) savings row of its policy. Policies are keyed by
# (period, polno), so the same statement serves one month or all of them; ``live`` is
# the in-force coverage rows in scope.
_POLICY_TABLES_CTE = """
hi AS (SELECT period, polno FROM live WHERE left(plan, 2) = 'HI' AND init_sa >= 10000
       AND partner = 'SC' AND packcode IN ('RU5', 'RU6')),
cmr AS (SELECT period, polno FROM live WHERE left(plan, 2) = 'CM' AND partner = 'SC'
        AND packcode IN ('RU5', 'RU6')),
qual AS (SELECT period, polno FROM hi INTERSECT SELECT period, polno FROM cmr),
tier_bases AS (
  SELECT period, polno,
    CAST((op + ehp + eop) * CASE mode WHEN 'Y' THEN 1 WHEN 'H' THEN 2 WHEN 'Q' THEN 4 WHEN 'M' THEN 12 END
         AS DECIMAL(18,2)) AS ap
  FROM live WHERE substr(plan, 3, 2) = 'LD' AND mode <> 'S' AND partner = 'SC'
    AND (period, polno) IN (SELECT period, polno FROM qual)),
tier_riders AS (SELECT period, polno, packcode, init_sa FROM live
                WHERE left(plan, 2) = 'CM' AND (period, polno) IN (SELECT period, polno FROM qual)),
tier_rows AS (
  SELECT r.period, r.polno, CASE
      WHEN r.init_sa < CASE WHEN 3 * b.ap > 10000000 THEN 10000000 ELSE 3 * b.ap END THEN NULL
      WHEN b.ap < 500000 THEN r.packcode || 'B'
      WHEN b.ap >= 2000000 THEN r.packcode || 'D'
      ELSE r.packcode || 'C' END AS rpul_packcode
  FROM tier_riders r JOIN tier_bases b ON r.period = b.period AND r.polno = b.polno),
base_totals AS (
  SELECT period, polno, CAST(sum(init_sa) AS DECIMAL(18,2)) AS base_init_sa
  FROM live WHERE substr(plan, 3, 2) IN ('LD', 'PD', 'SD') GROUP BY period, polno
)
"""

_STAGED_ROWS_CTE = """
stg AS (
  SELECT period, polno, packcode, plan, partner, mode, sex, CAST(doi AS INTEGER) AS doi,
    CAST(dob1 AS INTEGER) AS dob1, CAST(round(init_sa, 0) AS DECIMAL(18,2)) AS init_sa,
    CAST(round(cur_sa, 0) AS DECIMAL(18,2)) AS cur_sa, CAST(floor(op) AS DECIMAL(18,2)) AS op,
    ehp, eop, sub_risk, term, ure_tt_unt, ure_tt_uv
  FROM live
),
joined AS (
  SELECT s.*, dm.dist, um.prod_name, um.prod_name_repriced, um.pol_term, um.pol_trm_age_ind,
    um.prm_term, um.prm_trm_age_ind, sp.spcode, t.rpul_packcode, b.base_init_sa,
    """ + PREM_FREQ_SQL.replace("mode", "s.mode").replace("plan", "s.plan") + """ AS prem_freq
  FROM stg s
  LEFT JOIN dm ON s.partner = dm.partner
  LEFT JOIN um ON s.packcode = um.packcode AND s.plan = um.product AND dm.dist = um.dist
  LEFT JOIN sp ON dm.dist = sp.dist
  LEFT JOIN tier_rows t ON s.period = t.period AND s.polno = t.polno
  LEFT JOIN base_totals b ON s.period = b.period AND s.polno = b.polno
),
measured AS (
  SELECT *,
    CAST(op * prem_freq AS DECIMAL(18,2)) AS m_annual_prem_b,
    CAST(ehp * prem_freq AS DECIMAL(18,2)) AS m_annual_prem_xh,
    CAST(eop * prem_freq AS DECIMAL(18,2)) AS m_annual_prem_xo,
    CAST((op + ehp + eop) * prem_freq AS DECIMAL(18,2)) AS m_annual_prem,
    cur_sa AS m_sum_assured,
    CAST(round(ure_tt_uv - 0.00499, 2) AS DECIMAL(18,2)) AS m_val_units,
    init_sa AS m_init_sa,
    ure_tt_unt AS m_no_unit,
    CAST(CASE WHEN right(plan, 2) IN ('LD', 'PD', 'SD') THEN init_sa ELSE base_init_sa END
         AS DECIMAL(18,2)) AS m_sa_basic
  FROM joined
),
prot AS (SELECT * FROM measured WHERE plan <> 'R7SD'),
sav AS (SELECT * FROM measured WHERE plan = 'R7SD'),
merged AS (
  SELECT p.*,
    """ + ",\n    ".join(f"v.m_{m} AS v_{m}" for m in MERGED_MEASURES) + """
  FROM prot p LEFT JOIN sav v ON p.period = v.period AND p.polno = v.polno AND p.plan = 'R7PD'
),
""" + DATE_PARTS_CTE.replace("FROM cov", "FROM merged") + """,
finished AS (
  SELECT parts.*, """ + LEGACY_AGE_SQL + """ AS age_at_entry,
    CAST(m_sum_assured + coalesce(v_sum_assured, 0) AS DECIMAL(18,2)) AS sa_total,
    CASE WHEN strptime(CAST(doi AS VARCHAR), '%Y%m%d') < DATE '2018-05-15' THEN prod_name
         WHEN strptime(CAST(doi AS VARCHAR), '%Y%m%d') >= DATE '2018-05-15' THEN prod_name_repriced
    END AS filename,
    CAST(year(vd.end_date_e) AS INTEGER) AS val_year
  FROM parts LEFT JOIN val_date vd ON parts.period = vd.period
)
"""


def _merged_sql(m: str, kind: str = "DECIMAL(18,2)") -> str:
    return f"CAST(m_{m} + coalesce(v_{m}, 0) AS {kind}) AS {m}"


def _split_sql(m: str) -> str:
    return f"CAST(m_{m} AS DECIMAL(18,2)) AS {m}_a, CAST(coalesce(v_{m}, 0) AS DECIMAL(18,2)) AS {m}_c"


def _model_point_sql(all_periods: bool) -> str:
    live = "live AS (SELECT * FROM cov_all WHERE ppstat = 'IF')" if all_periods else "live AS (SELECT * FROM cov)"
    return with_ctes(
        NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, live, _POLICY_TABLES_CTE, _STAGED_ROWS_CTE
    ) + f"""
SELECT {"period, " if all_periods else ""}spcode, age_at_entry,
  {_merged_sql("annual_prem_b")}, {_merged_sql("annual_prem_xh")}, {_merged_sql("annual_prem_xo")},
  sub_risk AS annual_prem_xh_pc, 0 AS annual_prem_xo_pc, {_merged_sql("annual_prem")},
  e_day AS entry_day, e_mo AS entry_month, e_yr AS entry_year, 1 AS init_pols_if,
  CAST(CASE WHEN pol_trm_age_ind = 1 THEN pol_term - age_at_entry ELSE term END AS INTEGER) AS pol_term_y,
  CAST(CASE WHEN prm_trm_age_ind = 1 THEN prm_term - age_at_entry ELSE prm_term END AS INTEGER) AS prem_paybl_y,
  prem_freq, CAST(CASE sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 END AS INTEGER) AS sex,
  sa_total AS sum_assured, dist, plan AS product, coalesce(rpul_packcode, packcode) AS package_code,
  CAST(CASE WHEN left(plan, 2) = 'CM' THEN 1 WHEN plan <> 'R1LD' THEN 0
            WHEN sa_total > 2500000 THEN 1 ELSE 0 END AS INTEGER) AS re_ind,
  CAST(CASE WHEN left(plan, 2) = 'CM' THEN
         100.0 * (1.0 - (least(CAST(sa_total AS DOUBLE) / 4, 500000.0)
                         + least(CAST(sa_total AS DOUBLE) * 0.75, 1500000.0))
                  / (CAST(sa_total AS DOUBLE) * 2))
       WHEN plan <> 'R1LD' THEN 0
       WHEN sa_total > 2500000 THEN
         CAST((2 * CAST((sa_total - 2500000) * 100 AS HUGEINT) * 1000000 + CAST(sa_total AS HUGEINT))
              // (2 * CAST(sa_total AS HUGEINT)) AS DOUBLE) / 1000000
       ELSE 0 END AS DOUBLE) AS rpr_reass_pc,
  filename, polno, 0 AS loan_int_pc, 0 AS add_term_m, 0 AS gtd_min_db, 0 AS rpr_ridc,
  'N/A' AS res_code,
  CAST(CASE WHEN filename = 'U_SULT' THEN 97 WHEN m_annual_prem < 500000 THEN 95 ELSE 97 END
       AS INTEGER) AS alloc_pc,
  {_merged_sql("val_units")}, 'N/A' AS csv_code, {_merged_sql("init_sa")},
  {_merged_sql("no_unit", "DECIMAL(20,6)")}, 0 AS policy_status, 0 AS acc_clm,
  {_merged_sql("sa_basic")}, spcode AS channel_code,
  {", ".join(_split_sql(m) for m in SPLIT_MEASURES)},
  CAST(CASE WHEN e_yr = val_year THEN 1 ELSE 0 END AS INTEGER) AS nb_ind
FROM finished"""


MODEL_POINT_BUILD_SQL = _model_point_sql(all_periods=False)

MODEL_POINTS_ALL_PERIODS_SQL = _model_point_sql(all_periods=True)

NEW_BUSINESS_EXTRACT_SQL = f"SELECT * FROM ({MODEL_POINT_BUILD_SQL}) WHERE nb_ind = 1"

NEW_BUSINESS_ALL_PERIODS_SQL = f"SELECT * FROM ({MODEL_POINTS_ALL_PERIODS_SQL}) WHERE nb_ind = 1"

SAVINGS_MERGE_SQL = (
    "SELECT polno, product, package_code, " + ", ".join(MERGED_MEASURES) + ", "
    + ", ".join(f"{m}_{p}" for m in SPLIT_MEASURES for p in ("a", "c"))
    + f" FROM ({MODEL_POINT_BUILD_SQL}) WHERE product = 'R7PD'"
)

PROTECTION_SAVINGS_SPLIT_SQL = (
    "SELECT polno, product, " + ", ".join(f"{m}, {m}_a, {m}_c" for m in SPLIT_MEASURES)
    + f" FROM ({MODEL_POINT_BUILD_SQL}) WHERE product = 'R7PD'"
)


def _month_end_counts_sql() -> str:
    from modelpoints.plans.policy_reports import (
        BASE_SUM_ASSURED_SQL,
        COMMISSION_PACKAGES_SQL,
        ORPHAN_SAVINGS_REPORT_SQL,
    )

    parts = {
        "base_sum_assured": BASE_SUM_ASSURED_SQL,
        "commission_packages": COMMISSION_PACKAGES_SQL,
        "model_points": MODEL_POINT_BUILD_SQL,
        "new_business": NEW_BUSINESS_EXTRACT_SQL,
        "orphan_savings": ORPHAN_SAVINGS_REPORT_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS \"table\", CAST(count(*) AS BIGINT) AS \"rows\" FROM ({sql})"
        for name, sql in parts.items()
    )


# Row counts of the tables the month-end run stores.
MONTH_END_MODEL_POINT_RUN_SQL = _month_end_counts_sql()

GROUPED_MODEL_POINTS_SQL = f"""
SELECT {", ".join(GROUPING_COLUMNS)}, count(*) AS init_pols_if, sum(annual_prem) AS annual_prem,
  sum(sum_assured) AS sum_assured, sum(val_units) AS val_units
FROM ({MODEL_POINT_BUILD_SQL}) GROUP BY {", ".join(GROUPING_COLUMNS)}"""

MODEL_POINT_FILES_SQL = f"""
SELECT filename, count(*) AS model_points, sum(sum_assured) AS sum_assured
FROM ({MODEL_POINT_BUILD_SQL}) GROUP BY filename"""

MODEL_POINT_TOTALS_BY_PRODUCT_SQL = f"""
SELECT period, product, CAST(count(*) AS BIGINT) AS model_points, sum(annual_prem) AS annual_prem,
  sum(sum_assured) AS sum_assured, sum(init_sa) AS init_sa, sum(val_units) AS val_units
FROM ({MODEL_POINTS_ALL_PERIODS_SQL}) GROUP BY period, product"""


def _invariants_sql() -> str:
    merged = "\nUNION ALL\n".join(
        f"SELECT 'merged_{m}_equals_parts', CAST(count(*) AS BIGINT), "
        f"CAST(count(*) FILTER (WHERE NOT ({m} IS NOT DISTINCT FROM {m}_a + {m}_c)) AS BIGINT) FROM mp"
        for m in SPLIT_MEASURES
    )
    return with_ctes(NORMALISED_EXTRACT_CTE, f"mp AS ({MODEL_POINT_BUILD_SQL})", """
inputs AS (
  SELECT polno, count(*) FILTER (WHERE plan <> 'R7SD') AS n_rows,
    count(*) FILTER (WHERE plan = 'R7PD') AS n_pd, count(*) FILTER (WHERE plan = 'R7SD') AS n_sd,
    sum(round(cur_sa, 0)) AS in_sa, count(*) FILTER (WHERE cur_sa IS NULL) AS n_null_sa
  FROM cov WHERE plan IS NOT NULL GROUP BY polno),
outputs AS (SELECT polno, count(*) AS n_mp, sum(sum_assured) AS out_sa FROM mp GROUP BY polno),
clean AS (
  SELECT i.in_sa, o.out_sa FROM inputs i JOIN outputs o ON i.polno = o.polno
  WHERE o.n_mp = i.n_rows AND i.n_sd <= 1 AND (i.n_sd = 0 OR i.n_pd = 1) AND i.n_null_sa = 0)""") + f"""
SELECT 'new_business_subset' AS "check", CAST(NULL AS BIGINT) AS checked, CAST(0 AS BIGINT) AS failures
UNION ALL
{merged}
UNION ALL
SELECT 'no_savings_product', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE product = 'R7SD') AS BIGINT) FROM mp
UNION ALL
SELECT 'sum_assured_reconciles', CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE in_sa IS DISTINCT FROM out_sa) AS BIGINT) FROM clean"""


# The invariant checks over the SQL build; every failure count is 0.
MODEL_POINT_INVARIANTS_SQL = _invariants_sql()

