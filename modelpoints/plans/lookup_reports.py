"""Coverages joined to the hand-kept lookups, and the checks run before a build:
the lookup audit and null pre-check, missing and repeated lookup keys, and product
names missing for an entry date.

Lookups are small, hand-kept tables: they are broadcast after a size check, so
these reports scan the extract once without any shuffle of coverage rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions import amounts, codes, dates
from modelpoints.operators.coverage import entry_age, round_amounts, with_date_parts
from modelpoints.operators.filters import in_force
from modelpoints.operators.lookups import audit_join, with_channel, with_distributor, with_product_model
from modelpoints.operators.nearest import nearest_keys
from modelpoints.operators.quality import audit_scope, duplicate_lookup_keys, lookup_gaps, rows_with_nulls
from modelpoints.operators.valuation import allocation_rate as alloc_rule
from modelpoints.operators.valuation import product_filename as filename_rule
from modelpoints.operators.valuation import resolve_terms
from modelpoints.plans.sql import (
    DATE_PARTS_CTE,
    LEGACY_AGE_SQL,
    NORMALISED_EXTRACT_CTE,
    NORMALISED_LOOKUPS_CTE,
    PREM_FREQ_SQL,
    with_ctes,
)
from modelpoints.schemas import AUDIT_COLUMNS, LOOKUP_CODE_COLUMNS
from modelpoints.sources import load_lookups, read_snapshot, read_table, write_replacing
from modelpoints.sources.tables import normalise_codes


def _cov(spark, tables_dir, period):
    return in_force(read_snapshot(spark, tables_dir, period))


def _with_model(spark, tables_dir, period):
    lk = load_lookups(spark, tables_dir)
    return with_product_model(with_distributor(_cov(spark, tables_dir, period), lk.dist_model), lk.ul_model)


def with_distributor_report(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Distributor of each in-force coverage through its selling partner."""
    lk = load_lookups(spark, tables_dir)
    df = with_distributor(_cov(spark, tables_dir, period), lk.dist_model)
    return df.select("polno", "plan", "packcode", "partner", "dist")


WITH_DISTRIBUTOR_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE) + """
SELECT c.polno, c.plan, c.packcode, c.partner, dm.dist
FROM cov c LEFT JOIN dm ON c.partner = dm.partner"""


def with_product_model_report(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Product names and term rules of each in-force coverage."""
    return _with_model(spark, tables_dir, period).select(
        "polno", "plan", "packcode", "dist", "prod_name", "prod_name_repriced",
        "pol_term", "pol_trm_age_ind", "prm_term", "prm_trm_age_ind",
    )


_COV_MODEL_CTE = """
cm AS (
  SELECT c.*, dm.dist, um.prod_name, um.prod_name_repriced, um.pol_term, um.pol_trm_age_ind,
         um.prm_term, um.prm_trm_age_ind
  FROM cov c LEFT JOIN dm ON c.partner = dm.partner
  LEFT JOIN um ON c.packcode = um.packcode AND c.plan = um.product AND dm.dist = um.dist
)"""

WITH_PRODUCT_MODEL_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, _COV_MODEL_CTE) + """
SELECT polno, plan, packcode, dist, prod_name, prod_name_repriced, pol_term, pol_trm_age_ind,
       prm_term, prm_trm_age_ind
FROM cm"""


def with_channel_report(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Sales-channel code of each in-force coverage through its distributor."""
    lk = load_lookups(spark, tables_dir)
    df = with_channel(with_distributor(_cov(spark, tables_dir, period), lk.dist_model), lk.spcode)
    return df.select("polno", "plan", "dist", "spcode", "channel_code")


WITH_CHANNEL_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE) + """
SELECT c.polno, c.plan, dm.dist, sp.spcode, sp.spcode AS channel_code
FROM cov c LEFT JOIN dm ON c.partner = dm.partner LEFT JOIN sp ON dm.dist = sp.dist"""


def product_filename(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Product file name for the entry date; an impossible in-force date fails."""
    cfg = RunConfig(period=period)
    df = _with_model(spark, tables_dir, period)
    return df.select(
        "polno", "plan", "doi",
        filename_rule(F.col("doi"), F.col("prod_name"), F.col("prod_name_repriced"), cfg).alias("filename"),
    )


_FILENAME_SQL = """CASE
    WHEN strptime(CAST(CAST(doi AS INTEGER) AS VARCHAR), '%Y%m%d') < DATE '2018-05-15' THEN prod_name
    WHEN strptime(CAST(CAST(doi AS INTEGER) AS VARCHAR), '%Y%m%d') >= DATE '2018-05-15' THEN prod_name_repriced
  END"""

PRODUCT_FILENAME_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, _COV_MODEL_CTE) + f"""
SELECT polno, plan, doi, {_FILENAME_SQL} AS filename FROM cm"""


def allocation_rate(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Premium allocation percentage from file name and annual premium."""
    cfg = RunConfig(period=period)
    df = round_amounts(_with_model(spark, tables_dir, period), cfg.rounding)
    freq = codes.premium_frequency(F.col("mode"), F.col("plan"))
    df = df.withColumns(
        {
            "filename": filename_rule(F.col("doi"), F.col("prod_name"), F.col("prod_name_repriced"), cfg),
            "annual_prem": amounts.annualise(amounts.modal_total(F.col("op"), F.col("ehp"), F.col("eop")), freq),
        }
    )
    return df.select(
        "polno", "plan", "filename", "annual_prem",
        alloc_rule(F.col("filename"), F.col("annual_prem"), cfg).alias("alloc_pc"),
    )


ALLOCATION_RATE_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, _COV_MODEL_CTE) + f"""
SELECT polno, plan, filename, annual_prem,
  CAST(CASE WHEN filename = 'U_SULT' THEN 97 WHEN annual_prem < 500000 THEN 95 ELSE 97 END AS INTEGER) AS alloc_pc
FROM (SELECT polno, plan, {_FILENAME_SQL} AS filename,
        CAST((floor(op) + ehp + eop) * {PREM_FREQ_SQL} AS DECIMAL(18,2)) AS annual_prem FROM cm)"""


def resolved_terms(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Policy and premium terms in years, fixed or running to an age."""
    df = entry_age(with_date_parts(_with_model(spark, tables_dir, period)), "legacy")
    df = resolve_terms(df.withColumn("pol_term_y", F.col("term")))
    return df.select("polno", "plan", "age_at_entry", "pol_term_y", "prem_paybl_y")


RESOLVED_TERMS_SQL = with_ctes(
    NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE, _COV_MODEL_CTE,
    DATE_PARTS_CTE.replace("FROM cov", "FROM cm"),
) + f"""
SELECT polno, plan, age_at_entry,
  CAST(CASE WHEN pol_trm_age_ind = 1 THEN pol_term - age_at_entry ELSE term END AS INTEGER) AS pol_term_y,
  CAST(CASE WHEN prm_trm_age_ind = 1 THEN prm_term - age_at_entry ELSE prm_term END AS INTEGER) AS prem_paybl_y
FROM (SELECT *, {LEGACY_AGE_SQL} AS age_at_entry FROM parts)"""


def lookup_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys held by two or more rows of their lookup."""
    keys = {"ul_dist_model": ["partner"], "spcode": ["dist"], "ul_model": ["packcode", "product", "dist"]}
    frames = [
        duplicate_lookup_keys(
            normalise_codes(read_table(spark, tables_dir, name), LOOKUP_CODE_COLUMNS[name]), name, cols
        )
        for name, cols in keys.items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


LOOKUP_DUPLICATE_KEYS_SQL = with_ctes(NORMALISED_LOOKUPS_CTE) + """
SELECT 'ul_dist_model' AS lookup, coalesce(partner, '') AS key, CAST(sum(n) AS BIGINT) AS "rows",
       CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT partner, dist, count(*) AS n FROM dm GROUP BY ALL) GROUP BY partner HAVING sum(n) >= 2
UNION ALL
SELECT 'spcode', coalesce(dist, ''), CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT dist, spcode, count(*) AS n FROM sp GROUP BY ALL) GROUP BY dist HAVING sum(n) >= 2
UNION ALL
SELECT 'ul_model', coalesce(packcode, '') || '|' || coalesce(product, '') || '|' || coalesce(dist, ''),
       CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT *, count(*) AS n FROM um GROUP BY ALL) GROUP BY packcode, product, dist HAVING sum(n) >= 2"""


def lookup_gap_report(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Missing lookup keys of the month with the number of coverage rows each affects."""
    lk = load_lookups(spark, tables_dir)
    scope = audit_scope(_cov(spark, tables_dir, period))
    return lookup_gaps(scope, lk.dist_model, lk.spcode, lk.ul_model).drop("period")


LOOKUP_GAP_REPORT_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE) + """
, scope AS (SELECT * FROM cov WHERE plan NOT IN ('R7SD')),
ddm AS (SELECT DISTINCT partner, dist FROM dm),
reached AS (SELECT s.*, d.dist FROM scope s JOIN ddm d ON s.partner = d.partner)
SELECT 'ul_dist_model' AS lookup, partner, CAST(NULL AS VARCHAR) AS dist, CAST(NULL AS VARCHAR) AS packcode,
       CAST(NULL AS VARCHAR) AS plan, CAST(count(*) AS BIGINT) AS "rows"
FROM scope s WHERE NOT EXISTS (SELECT 1 FROM ddm d WHERE d.partner = s.partner) GROUP BY partner
UNION ALL
SELECT 'spcode', NULL, dist, NULL, NULL, CAST(count(*) AS BIGINT)
FROM reached r WHERE dist IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sp WHERE sp.dist = r.dist) GROUP BY dist
UNION ALL
SELECT 'ul_model', NULL, dist, packcode, plan, CAST(count(*) AS BIGINT)
FROM reached r WHERE dist IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM um WHERE um.packcode = r.packcode AND um.product = r.plan AND um.dist = r.dist)
GROUP BY dist, packcode, plan""".replace("\n, scope", ",\nscope")


def _joined_key(*columns: str):
    return F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in columns])


def near_lookup_keys(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """The month's missing lookup keys with the existing keys that they were probably meant to be.

    Returns lookup, key, rows (coverages affected), nearest_key and distance in edits.
    """
    lk = load_lookups(spark, tables_dir)
    product = _joined_key("packcode", "plan", "dist")
    key = F.when(F.col("lookup") == "ul_model", product).otherwise(F.coalesce("partner", "dist", F.lit("")))
    gaps = lookup_gap_report(spark, tables_dir, period).select("lookup", key.alias("key"), "rows")
    known = (
        lk.dist_model.select(F.lit("ul_dist_model").alias("lookup"), F.col("partner").alias("key"))
        .union(lk.spcode.select(F.lit("spcode"), "dist"))
        .union(lk.ul_model.select(F.lit("ul_model"), _joined_key("packcode", "product", "dist")))
    )
    return nearest_keys(gaps, known).select("lookup", "key", "rows", "nearest_key", "distance")


NEAR_LOOKUP_KEYS_SQL = with_ctes(NORMALISED_LOOKUPS_CTE) + f""",
gaps AS (
  SELECT lookup, "rows", CASE WHEN lookup = 'ul_model'
    THEN coalesce(packcode, '') || '|' || coalesce(plan, '') || '|' || coalesce(dist, '')
    ELSE coalesce(partner, dist, '') END AS key
  FROM ({LOOKUP_GAP_REPORT_SQL})),
known AS (
  SELECT 'ul_dist_model' AS lookup, partner AS known_key FROM dm
  UNION SELECT 'spcode', dist FROM sp
  UNION SELECT 'ul_model', coalesce(packcode, '') || '|' || coalesce(product, '') || '|' || coalesce(dist, '') FROM um),
near AS (
  SELECT g.lookup, g.key, known_key, levenshtein(g.key, known_key) AS distance
  FROM (SELECT DISTINCT lookup, key FROM gaps) g JOIN known k ON g.lookup = k.lookup
  WHERE levenshtein(g.key, known_key) <= least(2, length(g.key) / 2)
  QUALIFY distance = min(distance) OVER (PARTITION BY g.lookup, g.key))
SELECT g.lookup, g.key, g."rows", n.known_key AS nearest_key, CAST(n.distance AS INTEGER) AS distance
FROM gaps g LEFT JOIN near n ON g.lookup = n.lookup AND g.key = n.key"""


def repriced_name_gaps(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Coverages matching a product row whose name for their entry date is missing."""
    cfg = RunConfig(period=period)
    lk = load_lookups(spark, tables_dir)
    scope = audit_scope(_cov(spark, tables_dir, period)).where(dates.is_valid_yyyymmdd(F.col("doi")))
    df = with_product_model(with_distributor(scope, lk.dist_model), lk.ul_model, prefix="m_")
    entry = F.try_to_timestamp(F.col("doi").cast("int").cast("string"), F.lit("yyyyMMdd")).cast("date")
    cut = dates.date_lit(cfg.repricing_date)
    gap = ((entry < cut) & F.col("m_prod_name").isNull()) | ((entry >= cut) & F.col("m_prod_name_repriced").isNull())
    return df.where(F.col("m_product").isNotNull() & gap).select("polno", "plan", "packcode", "dist", "doi")


REPRICED_NAME_GAPS_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE) + """
SELECT c.polno, c.plan, c.packcode, dm.dist, c.doi
FROM cov c JOIN dm ON c.partner = dm.partner
JOIN um ON c.packcode = um.packcode AND c.plan = um.product AND dm.dist = um.dist
WHERE c.plan NOT IN ('R7SD') AND length(CAST(CAST(c.doi AS INTEGER) AS VARCHAR)) = 8
  AND try_strptime(CAST(CAST(c.doi AS INTEGER) AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND ((try_strptime(CAST(CAST(c.doi AS INTEGER) AS VARCHAR), '%Y%m%d') < DATE '2018-05-15' AND um.prod_name IS NULL)
    OR (try_strptime(CAST(CAST(c.doi AS INTEGER) AS VARCHAR), '%Y%m%d') >= DATE '2018-05-15'
        AND um.prod_name_repriced IS NULL))"""


def audit(spark: SparkSession, tables_dir: str, period: int | None) -> DataFrame:
    """The lookup audit (with ``period``) of one month, or of all months when None."""
    lk = load_lookups(spark, tables_dir)
    scope = audit_scope(in_force(read_snapshot(spark, tables_dir, period)))
    return audit_join(scope, lk.dist_model, lk.spcode, lk.ul_model)


def store_audit(spark: SparkSession, tables_dir: str, path: str, period: int = 201902) -> DataFrame:
    """Store the month's lookup audit at ``path``, replacing the previous one."""
    write_replacing(audit(spark, tables_dir, period).drop("period"), path)
    return spark.read.parquet(path)


def precheck(spark: SparkSession, tables_dir: str, path: str, period: int = 201902) -> DataFrame:
    """The null pre-check: store the full audit at ``path`` (replacing it) and return
    its rows holding a null in any column."""
    return rows_with_nulls(store_audit(spark, tables_dir, path, period))


def lookup_audit(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """The month's lookup audit, stored and read back."""
    from modelpoints.session import run_dir

    return store_audit(spark, tables_dir, os.path.join(run_dir(spark, "lookup_audit"), "lookup_audit"), period)


def null_precheck(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Audit rows whose lookups miss or leave a field null."""
    from modelpoints.session import run_dir

    return precheck(spark, tables_dir, os.path.join(run_dir(spark, "null_precheck"), "lookup_audit"), period)


_AUDIT_SELECT = """
SELECT c.period, c.polno, c.packcode AS packcode_orig, c.plan, c.partner, c.branchcode, c.ppstat, sp.spcode,
       um.packcode, um.product, um.dist, um.prod_name, um.prod_name_repriced, um.pol_term,
       um.pol_trm_age_ind, um.prm_term, um.prm_trm_age_ind
FROM {source} c LEFT JOIN dm ON c.partner = dm.partner LEFT JOIN sp ON dm.dist = sp.dist
LEFT JOIN um ON dm.dist = um.dist AND c.packcode = um.packcode AND c.plan = um.product
WHERE c.ppstat = 'IF' AND c.plan NOT IN ('R7SD')"""

_AUDIT_NULLS = " OR ".join(f"{c} IS NULL" for c in AUDIT_COLUMNS)

LOOKUP_AUDIT_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE) + (
    "SELECT * EXCLUDE (period) FROM (" + _AUDIT_SELECT.format(source="cov") + ")"
)

NULL_PRECHECK_SQL = LOOKUP_AUDIT_SQL + " WHERE " + _AUDIT_NULLS


def precheck_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The null pre-check of every month at once, with a leading period column."""
    return rows_with_nulls(audit(spark, tables_dir, None))


PRECHECK_ALL_PERIODS_SQL = with_ctes(NORMALISED_EXTRACT_CTE, NORMALISED_LOOKUPS_CTE) + (
    "SELECT * FROM (" + _AUDIT_SELECT.format(source="cov_all") + ") WHERE " + _AUDIT_NULLS
)
