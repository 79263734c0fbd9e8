"""Row-level views of one month's in-force coverages: selections, staged codes,
dates, ages, premiums, unit values, new-business flags, reinsurance and blockers.

Each report reads the month with its declared schema and normalised codes, keeps
in-force rows and applies one rule, so a reviewer can check that rule on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions import amounts, codes, dates
from modelpoints.functions.reinsurance import reinsurance_flag, reinsured_percentage
from modelpoints.operators.coverage import entry_age, round_amounts, standardize_coverages, with_date_parts
from modelpoints.operators.filters import exclude_plans, in_force, select_plans
from modelpoints.operators.quality import ambiguous_valuation_dates, build_blockers, duplicate_coverage_keys, rows_with_nulls
from modelpoints.operators.valuation import new_business_flag as nb_flag
from modelpoints.operators.valuation import valuation_dates, valuation_month, valuation_year, with_valuation_period
from modelpoints.plans.sql import (
    CORRECTED_AGE_SQL,
    DATE_PARTS_CTE,
    EXTRACT_COLUMNS_SQL,
    LEGACY_AGE_SQL,
    NORMALISED_EXTRACT_CTE,
    PREM_FREQ_SQL,
    with_ctes,
)
from modelpoints.sources import load_lookups, read_snapshot, read_table
from modelpoints.sources.tables import bounded_broadcast


def _cov(spark: SparkSession, tables_dir: str, period: int) -> DataFrame:
    return in_force(read_snapshot(spark, tables_dir, period))


def period_snapshot(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """All extract rows of the month, declared types, normalised codes."""
    return read_snapshot(spark, tables_dir, period)


PERIOD_SNAPSHOT_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f"SELECT {EXTRACT_COLUMNS_SQL} FROM cov_month"


def in_force_coverages(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """The month's in-force coverage rows."""
    return _cov(spark, tables_dir, period)


IN_FORCE_COVERAGES_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f"SELECT {EXTRACT_COLUMNS_SQL} FROM cov"


def rider_coverages(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """In-force rows of the HI and CM rider families."""
    return select_plans(_cov(spark, tables_dir, period), families=["HI", "CM"])


RIDER_COVERAGES_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + (
    f"SELECT {EXTRACT_COLUMNS_SQL} FROM cov WHERE left(plan, 2) IN ('HI', 'CM')"
)


def exclude_savings_rows(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """In-force rows except savings rows and rows without a plan."""
    return exclude_plans(_cov(spark, tables_dir, period), [codes.SAVINGS_PLAN])


EXCLUDE_SAVINGS_ROWS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + (
    f"SELECT {EXTRACT_COLUMNS_SQL} FROM cov WHERE plan NOT IN ('R7SD')"
)


def extract_null_rows(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """In-force rows with a null in any column that the extract has, declared or not."""
    return rows_with_nulls(in_force(read_snapshot(spark, tables_dir, period, undeclared=True)))


EXTRACT_NULL_ROWS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + (
    f"SELECT {EXTRACT_COLUMNS_SQL} FROM cov WHERE "
    + " OR ".join(f"{c.strip()} IS NULL" for c in EXTRACT_COLUMNS_SQL.split(","))
)


def rounded_amounts(
    spark: SparkSession, tables_dir: str, period: int = 201902, rounding: bool = True
) -> DataFrame:
    """Sums assured rounded to whole units and the basic premium floored."""
    df = round_amounts(_cov(spark, tables_dir, period), rounding)
    return df.select("polno", "plan", "init_sa", "cur_sa", "op", "ehp", "eop")


ROUNDED_AMOUNTS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT polno, plan, CAST(round(init_sa, 0) AS DECIMAL(18,2)) AS init_sa,
       CAST(round(cur_sa, 0) AS DECIMAL(18,2)) AS cur_sa, CAST(floor(op) AS DECIMAL(18,2)) AS op,
       ehp, eop
FROM cov"""


def sex_codes(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Sex as the projection model codes it: 0 male, 1 female, else null."""
    cov = _cov(spark, tables_dir, period)
    return cov.select("polno", "plan", codes.sex_code(F.col("sex")).alias("sex"))


SEX_CODES_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT polno, plan, CAST(CASE WHEN sex = 'M' THEN 0 WHEN sex = 'F' THEN 1 END AS INTEGER) AS sex
FROM cov"""


def premium_frequency(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Premium payments per year of each in-force coverage."""
    cov = _cov(spark, tables_dir, period)
    return cov.select(
        "polno", "plan", "mode", codes.premium_frequency(F.col("mode"), F.col("plan")).alias("prem_freq")
    )


PREMIUM_FREQUENCY_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + (
    f"SELECT polno, plan, mode, {PREM_FREQ_SQL} AS prem_freq FROM cov"
)


def coverage_component(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Component name from the last two plan characters."""
    cov = _cov(spark, tables_dir, period)
    return cov.select("polno", "plan", codes.component_name(F.col("plan")).alias("component"))


COVERAGE_COMPONENT_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT polno, plan, CASE right(plan, 2) WHEN 'LD' THEN 'Basic' WHEN 'ID' THEN 'Increase'
  WHEN 'TD' THEN 'Topup' WHEN 'LA' THEN 'Basic-ADB' WHEN 'LT' THEN 'Basic-TPD' END AS component
FROM cov"""


def entry_date_parts(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Day, month and year digits of entry and birth dates."""
    df = with_date_parts(_cov(spark, tables_dir, period))
    return df.select(
        "polno", "plan", dates.as_int(F.col("doi")).alias("doi"), dates.as_int(F.col("dob1")).alias("dob1"),
        F.col("e_day").alias("entry_day"), F.col("e_mo").alias("entry_month"),
        F.col("e_yr").alias("entry_year"), F.col("b_day").alias("birth_day"),
        F.col("b_mo").alias("birth_month"), F.col("b_yr").alias("birth_year"),
    )


ENTRY_DATE_PARTS_SQL = with_ctes(NORMALISED_EXTRACT_CTE, DATE_PARTS_CTE) + """
SELECT polno, plan, CAST(doi AS INTEGER) AS doi, CAST(dob1 AS INTEGER) AS dob1,
  e_day AS entry_day, e_mo AS entry_month, e_yr AS entry_year,
  b_day AS birth_day, b_mo AS birth_month, b_yr AS birth_year
FROM parts"""


def _ages(spark, tables_dir, period, rule, name="age_at_entry"):
    return entry_age(with_date_parts(_cov(spark, tables_dir, period)), rule, name)


def entry_age_legacy(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Entry age with the legacy rule, defects included."""
    return _ages(spark, tables_dir, period, "legacy").select("polno", "plan", "doi", "dob1", "age_at_entry")


ENTRY_AGE_LEGACY_SQL = with_ctes(NORMALISED_EXTRACT_CTE, DATE_PARTS_CTE) + (
    f"SELECT polno, plan, doi, dob1, {LEGACY_AGE_SQL} AS age_at_entry FROM parts"
)


def entry_age_corrected(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Entry age with the corrected rule."""
    return _ages(spark, tables_dir, period, "corrected").select("polno", "plan", "doi", "dob1", "age_at_entry")


ENTRY_AGE_CORRECTED_SQL = with_ctes(NORMALISED_EXTRACT_CTE, DATE_PARTS_CTE) + (
    f"SELECT polno, plan, doi, dob1, {CORRECTED_AGE_SQL} AS age_at_entry FROM parts"
)


def entry_age_defect_rows(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Rows whose legacy entry age differs from the corrected one."""
    df = entry_age(_ages(spark, tables_dir, period, "legacy", "age_legacy"), "corrected", "age_corrected")
    return df.where(F.col("age_legacy") != F.col("age_corrected")).select(
        "polno", "plan", "doi", "dob1", "age_legacy", "age_corrected"
    )


ENTRY_AGE_DEFECT_ROWS_SQL = with_ctes(NORMALISED_EXTRACT_CTE, DATE_PARTS_CTE) + f"""
SELECT * FROM (
  SELECT polno, plan, doi, dob1, {LEGACY_AGE_SQL} AS age_legacy, {CORRECTED_AGE_SQL} AS age_corrected
  FROM parts) WHERE age_legacy <> age_corrected"""


def annualized_premiums(
    spark: SparkSession, tables_dir: str, period: int = 201902, rounding: bool = True
) -> DataFrame:
    """Basic, extra and total premiums per year (basic premium floored when rounding)."""
    df = round_amounts(_cov(spark, tables_dir, period), rounding).withColumn(
        "prem_freq", codes.premium_frequency(F.col("mode"), F.col("plan"))
    )
    freq = F.col("prem_freq")
    return df.select(
        "polno", "plan", "prem_freq",
        amounts.annualise(F.col("op"), freq).alias("annual_prem_b"),
        amounts.annualise(F.col("ehp"), freq).alias("annual_prem_xh"),
        amounts.annualise(F.col("eop"), freq).alias("annual_prem_xo"),
        amounts.annualise(amounts.modal_total(F.col("op"), F.col("ehp"), F.col("eop")), freq).alias("annual_prem"),
    )


ANNUALIZED_PREMIUMS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f"""
SELECT polno, plan, prem_freq,
  CAST(fop * prem_freq AS DECIMAL(18,2)) AS annual_prem_b,
  CAST(ehp * prem_freq AS DECIMAL(18,2)) AS annual_prem_xh,
  CAST(eop * prem_freq AS DECIMAL(18,2)) AS annual_prem_xo,
  CAST((fop + ehp + eop) * prem_freq AS DECIMAL(18,2)) AS annual_prem
FROM (SELECT *, floor(op) AS fop, {PREM_FREQ_SQL} AS prem_freq FROM cov)"""


def unit_value_rounding(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Unit values to cents the legacy way."""
    cov = _cov(spark, tables_dir, period)
    return cov.select("polno", "plan", "ure_tt_uv", amounts.legacy_unit_value(F.col("ure_tt_uv")).alias("val_units"))


UNIT_VALUE_ROUNDING_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT polno, plan, ure_tt_uv, CAST(round(ure_tt_uv - 0.00499, 2) AS DECIMAL(18,2)) AS val_units
FROM cov"""


def legacy_rule_impact(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Per plan and field: how many rows the legacy rounding and age rules change, and the
    field's total under the legacy and the exact rule.

    All fields are counted in one aggregation; only its few rows are turned into one row a field.
    """
    cov = with_date_parts(_cov(spark, tables_dir, period))
    cov = entry_age(entry_age(cov, "legacy", "age_legacy"), "corrected", "age_corrected")
    frequency = codes.premium_frequency(F.col("mode"), F.col("plan"))

    def premium(op):
        return amounts.annualise(amounts.modal_total(op, F.col("ehp"), F.col("eop")), frequency)

    values = {
        "init_sa": (amounts.round_whole(F.col("init_sa")), F.col("init_sa")),
        "cur_sa": (amounts.round_whole(F.col("cur_sa")), F.col("cur_sa")),
        "annual_prem": (premium(amounts.floor_whole(F.col("op"))), premium(F.col("op"))),
        "val_units": (amounts.legacy_unit_value(F.col("ure_tt_uv")), F.col("ure_tt_uv")),
        "age_at_entry": (F.col("age_legacy"), F.col("age_corrected")),
    }
    impacts = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(legacy != exact).alias("rows_changed"),
            F.sum(legacy).cast("decimal(38,6)").alias("legacy_total"),
            F.sum(exact).cast("decimal(38,6)").alias("exact_total"),
        )
        for field, (legacy, exact) in values.items()
    ]
    return cov.groupBy("plan").agg(F.array(*impacts).alias("impacts")).select("plan", F.inline("impacts"))


LEGACY_RULE_IMPACT_SQL = with_ctes(NORMALISED_EXTRACT_CTE, DATE_PARTS_CTE, f"""
fields AS (
  SELECT plan, 'init_sa' AS field, round(init_sa, 0) AS legacy, init_sa AS exact FROM cov
  UNION ALL SELECT plan, 'cur_sa', round(cur_sa, 0), cur_sa FROM cov
  UNION ALL SELECT plan, 'annual_prem', (floor(op) + ehp + eop) * {PREM_FREQ_SQL},
    (op + ehp + eop) * {PREM_FREQ_SQL} FROM cov
  UNION ALL SELECT plan, 'val_units', round(ure_tt_uv - 0.00499, 2), ure_tt_uv FROM cov
  UNION ALL SELECT plan, 'age_at_entry', {LEGACY_AGE_SQL}, {CORRECTED_AGE_SQL} FROM parts
)""") + """
SELECT plan, field, count(*) FILTER (WHERE legacy <> exact) AS rows_changed,
  sum(legacy) AS legacy_total, sum(exact) AS exact_total
FROM fields GROUP BY plan, field"""


def new_business_flag(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """1 for coverages that entered in the valuation year, else 0."""
    vd = read_table(spark, tables_dir, "val_date").where(F.col("period") == period)
    df = with_valuation_period(with_date_parts(_cov(spark, tables_dir, period)), vd)
    return df.select(
        "polno", "plan", F.col("e_yr").alias("entry_year"),
        nb_flag(F.col("e_yr"), F.col("val_year")).alias("nb_ind"),
    )


NEW_BUSINESS_FLAG_SQL = with_ctes(NORMALISED_EXTRACT_CTE, DATE_PARTS_CTE) + """
SELECT polno, plan, e_yr AS entry_year,
  CAST(CASE WHEN e_yr = (SELECT CAST(year(end_date_e) AS INTEGER) FROM val_date WHERE period = 201902)
       THEN 1 ELSE 0 END AS INTEGER) AS nb_ind
FROM parts"""


def valuation_period(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """(period, val_year, val_month) of the run; null without a date, an error with
    several."""
    vd = read_table(spark, tables_dir, "val_date").where(F.col("period") == period)
    one = vd.agg(F.count("*").alias("_val_rows"), F.max("end_date_e").alias("_val_end"))
    return one.select(
        F.lit(period).cast("int").alias("period"),
        valuation_year().alias("val_year"),
        valuation_month().alias("val_month"),
    )


VALUATION_PERIOD_SQL = """
SELECT CAST(201902 AS INTEGER) AS period,
  (SELECT CAST(year(end_date_e) AS INTEGER) FROM val_date WHERE period = 201902) AS val_year,
  (SELECT CAST(month(end_date_e) AS INTEGER) FROM val_date WHERE period = 201902) AS val_month"""


def reinsurance_terms(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """Reinsurance flag and share of each coverage on its own rounded sum assured."""
    cfg = RunConfig(period=period)
    cov = exclude_plans(_cov(spark, tables_dir, period), [codes.SAVINGS_PLAN])
    sa = amounts.round_whole(F.col("cur_sa"))
    return cov.select("polno", "plan", sa.alias("sum_assured")).select(
        "polno", "plan", "sum_assured",
        reinsurance_flag(F.col("plan"), F.col("sum_assured"), cfg).alias("re_ind"),
        reinsured_percentage(F.col("plan"), F.col("sum_assured"), cfg).alias("rpr_reass_pc"),
    )


REINSURANCE_TERMS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT polno, plan, s AS sum_assured,
  CAST(CASE WHEN left(plan, 2) = 'CM' THEN 1 WHEN plan <> 'R1LD' THEN 0
            WHEN s > 2500000 THEN 1 ELSE 0 END AS INTEGER) AS re_ind,
  CAST(CASE WHEN left(plan, 2) = 'CM' THEN
         100.0 * (1.0 - (least(CAST(s AS DOUBLE) / 4, 500000.0) + least(CAST(s AS DOUBLE) * 0.75, 1500000.0))
                  / (CAST(s AS DOUBLE) * 2))
       WHEN plan <> 'R1LD' THEN 0
       WHEN s > 2500000 THEN
         CAST((2 * CAST((s - 2500000) * 100 AS HUGEINT) * 1000000 + CAST(s AS HUGEINT))
              // (2 * CAST(s AS HUGEINT)) AS DOUBLE) / 1000000
       ELSE 0 END AS DOUBLE) AS rpr_reass_pc
FROM (SELECT *, CAST(round(cur_sa, 0) AS DECIMAL(18,2)) AS s FROM cov WHERE plan NOT IN ('R7SD'))"""


def build_blocker_check(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """What would make the month's build fail: impossible entry dates, zero CM sums
    assured and several valuation dates for the month."""
    cov = _cov(spark, tables_dir, period)
    vd = read_table(spark, tables_dir, "val_date").where(F.col("period") == period)
    return build_blockers(cov).unionByName(ambiguous_valuation_dates(vd)).select("polno", "plan", "doi", "reason")


BUILD_BLOCKER_CHECK_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT polno, plan, doi, 'invalid_doi' AS reason FROM cov
WHERE doi IS NOT NULL AND NOT coalesce(
  length(CAST(CAST(doi AS BIGINT) AS VARCHAR)) = 8
  AND try_strptime(CAST(CAST(doi AS BIGINT) AS VARCHAR), '%Y%m%d') IS NOT NULL, false)
UNION ALL
SELECT polno, plan, doi, 'zero_cm_sum_assured' FROM cov WHERE left(plan, 2) = 'CM' AND round(cur_sa, 0) = 0
UNION ALL
SELECT NULL, NULL, NULL, 'several_valuation_dates' FROM val_date WHERE period = 201902 HAVING count(*) >= 2"""


def duplicate_coverage_keys_report(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """(polno, plan) pairs held by several in-force rows."""
    cov = in_force(read_snapshot(spark, tables_dir, period, undeclared=True))
    return duplicate_coverage_keys(cov).drop("period")


DUPLICATE_COVERAGE_KEYS_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f"""
SELECT polno, plan, CAST(sum(copies) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT {EXTRACT_COLUMNS_SQL}, count(*) AS copies FROM cov GROUP BY ALL)
GROUP BY polno, plan HAVING sum(copies) > 1"""


def standardized_coverages(spark: SparkSession, tables_dir: str, period: int = 201902) -> DataFrame:
    """In-force coverages staged for the build (see ``standardize_coverages``)."""
    lk = load_lookups(spark, tables_dir)
    return standardize_coverages(_cov(spark, tables_dir, period), lk.dist_model, RunConfig(period=period))


STANDARDIZED_COVERAGES_SQL = with_ctes(
    NORMALISED_EXTRACT_CTE,
    """dm AS (SELECT upper(rtrim(partner)) AS partner, upper(rtrim(dist)) AS dist FROM ul_dist_model)""",
    """staged AS (
  SELECT c.period, c.polno, c.packcode, c.plan, CAST(c.doi AS INTEGER) AS doi,
    CAST(c.dob1 AS INTEGER) AS dob1, CAST(round(c.init_sa, 0) AS DECIMAL(18,2)) AS init_sa,
    CAST(round(c.cur_sa, 0) AS DECIMAL(18,2)) AS cur_sa, c.term AS coverterm, c.term2 AS payterm,
    c.ppstat, CAST(c.iss_dte AS INTEGER) AS iss_dte, CAST(c.eff_dte AS INTEGER) AS eff_dte,
    CAST(c.key_dte AS INTEGER) AS key_dte,
    CAST(CASE c.sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 END AS INTEGER) AS sex,
    """ + PREM_FREQ_SQL.replace("mode", "c.mode").replace("plan", "c.plan") + """ AS prem_freq,
    CAST(c.next_due AS INTEGER) AS next_due, CAST(floor(c.op) AS DECIMAL(18,2)) AS op, c.ehp,
    c.sub_risk, c.eop, CAST(c.exp_dte AS INTEGER) AS exp_dte, c.ure_coi, c.ure_tt_unt AS unit,
    c.att_age AS age, c.ure_tt_uv AS val_units_a, dm.dist, c.branchcode,
    CASE right(c.plan, 2) WHEN 'LD' THEN 'Basic' WHEN 'ID' THEN 'Increase' WHEN 'TD' THEN 'Topup'
      WHEN 'LA' THEN 'Basic-ADB' WHEN 'LT' THEN 'Basic-TPD' END AS component
  FROM cov c LEFT JOIN dm ON c.partner = dm.partner
)""",
    DATE_PARTS_CTE.replace("FROM cov", "FROM staged"),
) + "SELECT * FROM parts"


def key_date_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of the extract: its valuation date, the in-force rows and how many of
    them carry another key date (month end). The build takes the valuation year from
    the valuation-date table only, so a month whose rows disagree with it, or that has
    no valuation date, would be valued against the wrong year."""
    cfg = RunConfig()
    cov = in_force(read_snapshot(spark, tables_dir))
    vd = valuation_dates(read_table(spark, tables_dir, "val_date")).select(
        "period", F.col("_val_end").alias("end_date_e")
    )
    key = dates.as_int(F.col("key_dte"))
    end = F.date_format(F.col("end_date_e"), "yyyyMMdd").cast("int")
    joined = cov.select("period", key.alias("key")).join(
        bounded_broadcast(vd, cfg.broadcast_max_rows), "period", "left"
    )
    return joined.groupBy("period").agg(
        F.max("end_date_e").alias("end_date_e"),
        F.count("*").cast("bigint").alias("in_force_rows"),
        F.count(F.when(~F.col("key").eqNullSafe(end), 1)).cast("bigint").alias("other_key_date_rows"),
    )


KEY_DATE_CONSISTENCY_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + """
SELECT c.period, max(v.end_date_e) AS end_date_e, CAST(count(*) AS BIGINT) AS in_force_rows,
  CAST(count(*) FILTER (WHERE CAST(c.key_dte AS INTEGER) IS DISTINCT FROM
       CAST(strftime(v.end_date_e, '%Y%m%d') AS INTEGER)) AS BIGINT) AS other_key_date_rows
FROM cov_all c
LEFT JOIN (SELECT period, max(end_date_e) AS end_date_e FROM val_date GROUP BY period) v ON c.period = v.period
WHERE c.ppstat = 'IF'
GROUP BY c.period"""

