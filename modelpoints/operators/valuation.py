"""Valuation fields: valuation year, base sums assured, product names, allocation,
unit values, new-business flag and policy terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions import amounts, dates
from modelpoints.functions.codes import is_base_by_component, is_base_by_suffix
from modelpoints.operators import KEYS
from modelpoints.operators.commission import commission_packages
from modelpoints.operators.coverage import entry_age, standardize_coverages, with_defaults
from modelpoints.operators.lookups import with_channel, with_product_model
from modelpoints.operators.skew import salted_left_join

SEVERAL_VALUATION_DATES = "several valuation dates for one period"


def valuation_dates(val_date: DataFrame) -> DataFrame:
    """(period, _val_rows, _val_end): the valuation date of each month and how many
    rows name it. Use ``valuation_year`` on the joined result, which fails when a
    month has several dates instead of choosing one."""
    return val_date.groupBy("period").agg(
        F.count("*").alias("_val_rows"), F.max("end_date_e").alias("_val_end")
    )


def _checked(part: Column) -> Column:
    return F.when(F.col("_val_rows") > 1, F.raise_error(F.lit(SEVERAL_VALUATION_DATES))).otherwise(
        part
    ).cast("int")


def valuation_year() -> Column:
    return _checked(F.year(F.col("_val_end")))


def valuation_month() -> Column:
    return _checked(F.month(F.col("_val_end")))


def with_valuation_period(df: DataFrame, val_date: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Add ``val_year`` and ``val_month`` by the row's period (null without a date)."""
    from modelpoints.sources.tables import bounded_broadcast

    vd = bounded_broadcast(valuation_dates(val_date), max_rows)
    return (
        df.join(vd, "period", "left")
        .withColumns({"val_year": valuation_year(), "val_month": valuation_month()})
        .drop("_val_rows", "_val_end")
    )


def base_sum_assured(cov: DataFrame) -> DataFrame:
    """(period, polno, init_sa): raw initial sum assured summed over each policy's base
    rows (characters 3-4 LD, PD or SD). Nulls are skipped; all-null gives null."""
    return (
        cov.where(is_base_by_component(F.col("plan")))
        .groupBy(*KEYS)
        .agg(amounts.money(F.sum("init_sa")).alias("init_sa"))
    )


def policy_summary(cov: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """(period, polno, init_sa, _n_base, _n_hi, _n_cm) in one aggregation: the base
    sum assured of ``base_sum_assured`` and the rider counts of
    ``dual_rider_policies``, so both come from a single scan and shuffle."""
    from modelpoints.operators.commission import qualifying_cm_rider, qualifying_hi_rider

    base = is_base_by_component(F.col("plan"))
    hi, cm = qualifying_hi_rider(cfg), qualifying_cm_rider(cfg)
    return (
        cov.where(base | hi | cm)
        .groupBy(*KEYS)
        .agg(
            amounts.money(F.sum(F.when(base, F.col("init_sa")))).alias("init_sa"),
            F.count(F.when(base, 1)).alias("_n_base"),
            F.count(F.when(hi, 1)).alias("_n_hi"),
            F.count(F.when(cm, 1)).alias("_n_cm"),
        )
    )


def policy_tables(
    cov: DataFrame, summary: DataFrame, cfg: RunConfig = RunConfig()
) -> tuple[DataFrame, DataFrame]:
    """The commission tiers and the base sums assured of ``cov``, from its ``policy_summary``."""
    dual = summary.where((F.col("_n_hi") > 0) & (F.col("_n_cm") > 0)).select(*KEYS)
    base_sa = summary.where(F.col("_n_base") > 0).select(*KEYS, "init_sa")
    return commission_packages(cov, cfg, dual), base_sa


def policy_attributes(tiers: DataFrame, base_sa: DataFrame, savings: DataFrame) -> DataFrame:
    """Per-policy table joined once to every coverage of the policy.

    Rows with ``_protection`` false carry the tier rows and the base sum assured (one
    row per tier row, or one row for a policy with a base but no tier). Rows with
    ``_protection`` true carry the same rows combined with every savings part of the
    policy, for the policy's protection rows: the savings merge is part of the join.
    """
    attrs = tiers.join(base_sa.withColumnRenamed("init_sa", "base_init_sa"), list(KEYS), "full")
    plain = attrs.withColumn("_protection", F.lit(False))
    with_savings = attrs.join(savings, list(KEYS), "full").withColumn("_protection", F.lit(True))
    return plain.unionByName(with_savings, allowMissingColumns=True)


def product_filename(doi: Column, prod_name: Column, prod_name_repriced: Column, cfg: RunConfig) -> Column:
    """Original name for entries before the repricing date, repriced name from it on."""
    entry = dates.parse_yyyymmdd(doi)
    cut = dates.date_lit(cfg.repricing_date)
    return F.when(entry < cut, prod_name).when(entry >= cut, prod_name_repriced)


def allocation_rate(filename: Column, annual_prem: Column, cfg: RunConfig) -> Column:
    return (
        F.when(filename == cfg.allocation_exempt_product, cfg.allocation_high_pc)
        .when(annual_prem < F.lit(cfg.allocation_threshold), cfg.allocation_low_pc)
        .otherwise(cfg.allocation_high_pc)
        .cast("int")
    )


def new_business_flag(entry_year: Column, val_year: Column) -> Column:
    return F.when(entry_year == val_year, 1).otherwise(0).cast("int")


def resolve_terms(df: DataFrame) -> DataFrame:
    """Policy and premium terms in years: to an age when the lookup says so, else the
    coverage's own term (policy) or the lookup's term (premium)."""
    return df.withColumns(
        {
            "pol_term_y": F.when(
                F.col("pol_trm_age_ind") == 1, F.col("pol_term") - F.col("age_at_entry")
            ).otherwise(F.col("pol_term_y")).cast("int"),
            "prem_paybl_y": F.when(
                F.col("prm_trm_age_ind") == 1, F.col("prm_term") - F.col("age_at_entry")
            ).otherwise(F.col("prm_term")).cast("int"),
        }
    )


def _row_measures(staged: DataFrame) -> dict:
    """Premium, sum and unit measures of a staged coverage row."""
    freq = F.col("prem_freq")
    return {
        "annual_prem_b": amounts.annualise(F.col("op"), freq),
        "annual_prem_xh": amounts.annualise(F.col("ehp"), freq),
        "annual_prem_xo": amounts.annualise(F.col("eop"), freq),
        "annual_prem": amounts.annualise(amounts.modal_total(F.col("op"), F.col("ehp"), F.col("eop")), freq),
        "sum_assured": F.col("cur_sa"),
        "val_units": amounts.legacy_unit_value(F.col("val_units_a")),
        "init_sa": F.col("init_sa"),
        "no_unit": F.col("unit"),
    }


def savings_parts(
    cov: DataFrame,
    dist_model: DataFrame,
    spcode: DataFrame,
    ul_model: DataFrame,
    tiers: DataFrame,
    cfg: RunConfig = RunConfig(),
) -> DataFrame:
    """(period, polno, _sv_<measure>...) of each savings row, repeated as often as the
    row itself would be by the lookups and the policy's tier rows, so each protection
    row meets every savings row once per such copy."""
    from modelpoints.functions.codes import SAVINGS_PLAN

    sd = standardize_coverages(cov.where(F.col("plan") == SAVINGS_PLAN), dist_model, cfg)
    sd = with_channel(with_product_model(sd, ul_model), spcode)
    sd = sd.join(tiers.select(*KEYS), list(KEYS), "left")
    measures = _row_measures(sd)
    measures["sa_basic"] = F.when(is_base_by_suffix(F.col("plan")), F.col("init_sa"))
    return sd.select(*KEYS, *[c.alias(f"_sv_{m}") for m, c in measures.items()])


def enrich_coverages(
    staged: DataFrame,
    ul_model: DataFrame,
    spcode: DataFrame,
    policies: DataFrame,
    val_date: DataFrame,
    cfg: RunConfig = RunConfig(),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add product names and terms, channel, package code, basic sum assured, entry age,
    annual premiums, allocation, unit values, the new-business flag and, on protection
    rows, the savings parts (``_sv_*``).

    ``policies`` is ``policy_attributes``: one join on (period, polno, protection?)
    gives the tier fan-out, the base sum assured and the savings parts, and splits hot
    policies over several tasks. ``key_source`` (default ``staged``) is where hot
    policies are counted.
    """
    from modelpoints.functions.codes import PROTECTION_PLAN

    df = with_product_model(staged, ul_model)
    df = with_channel(df, spcode)
    df = df.withColumn("_protection", F.coalesce(F.col("plan") == PROTECTION_PLAN, F.lit(False)))
    df = salted_left_join(df, policies, [*KEYS, "_protection"], cfg.hot_key_rows, key_source=key_source)
    df = with_valuation_period(df, val_date, cfg.broadcast_max_rows)
    df = entry_age(df, cfg.age_rule)
    df = df.withColumns(_row_measures(df)).withColumns(
        {
            "filename": product_filename(
                F.col("doi"), F.col("prod_name"), F.col("prod_name_repriced"), cfg
            ),
            "package_code": F.coalesce(F.col("rpul_packcode"), F.col("packcode")),
            "sa_basic": F.when(is_base_by_suffix(F.col("plan")), F.col("init_sa")).otherwise(
                F.col("base_init_sa")
            ),
        }
    )
    df = with_defaults(df).withColumn(
        "alloc_pc", allocation_rate(F.col("filename"), F.col("annual_prem"), cfg)
    )
    return df.select(
        "period",
        "spcode",
        "age_at_entry",
        "annual_prem_b",
        "annual_prem_xh",
        "annual_prem_xo",
        F.col("sub_risk").alias("annual_prem_xh_pc"),
        "annual_prem_xo_pc",
        "annual_prem",
        F.col("e_day").alias("entry_day"),
        F.col("e_mo").alias("entry_month"),
        F.col("e_yr").alias("entry_year"),
        "init_pols_if",
        F.col("coverterm").alias("pol_term_y"),
        F.col("payterm").alias("prem_paybl_y"),
        "prem_freq",
        "sex",
        "sum_assured",
        "dist",
        F.col("plan").alias("product"),
        "package_code",
        "filename",
        "polno",
        "loan_int_pc",
        "add_term_m",
        "gtd_min_db",
        "rpr_ridc",
        "res_code",
        "csv_code",
        "channel_code",
        "init_sa",
        "no_unit",
        "alloc_pc",
        "val_units",
        "pol_status",
        "acc_clm",
        amounts.money(F.col("sa_basic")).alias("sa_basic"),
        "pol_term",
        "pol_trm_age_ind",
        "prm_term",
        "prm_trm_age_ind",
        "product_port",
        "mas_pol",
        "indicator",
        "rpul_packcode",
        new_business_flag(F.col("e_yr"), F.col("val_year")).alias("nb_ind"),
        *[c for c in df.columns if c.startswith("_sv_")],
    )


def stage_and_enrich(
    cov: DataFrame,
    dist_model: DataFrame,
    spcode: DataFrame,
    ul_model: DataFrame,
    val_date: DataFrame,
    cfg: RunConfig = RunConfig(),
    tables: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """In-force coverages to enriched model-point rows with their savings parts.

    Savings rows and rows without a plan produce no model point of their own, so
    they are dropped before the main join; savings rows reach their protection rows
    through ``savings_parts``. ``tables`` are the ``policy_tables`` when they are stored
    already; each is used several times.
    """
    from modelpoints.functions.codes import PROTECTION_PLAN, SAVINGS_PLAN
    from modelpoints.operators.filters import exclude_plans

    tiers, base_sa = tables or policy_tables(cov, policy_summary(cov, cfg), cfg)
    savings = savings_parts(cov, dist_model, spcode, ul_model, tiers, cfg)
    policies = policy_attributes(tiers, base_sa, savings)
    kept = exclude_plans(cov, [SAVINGS_PLAN])
    staged = standardize_coverages(kept, dist_model, cfg)
    keys = kept.select(*KEYS, F.coalesce(F.col("plan") == PROTECTION_PLAN, F.lit(False)).alias("_protection"))
    return enrich_coverages(staged, ul_model, spcode, policies, val_date, cfg, key_source=keys)
