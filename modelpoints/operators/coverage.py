"""Staging of in-force coverages into the fields the projection system reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions import ages, amounts, codes, dates
from modelpoints.operators.lookups import with_distributor


def round_amounts(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Round sums assured to whole units and floor the basic premium, as the legacy
    system does. Extra premiums are left as they are."""
    if not enabled:
        return df
    return df.withColumns(
        {
            "init_sa": amounts.round_whole(F.col("init_sa")),
            "cur_sa": amounts.round_whole(F.col("cur_sa")),
            "op": amounts.floor_whole(F.col("op")),
        }
    )


def with_date_parts(df: DataFrame) -> DataFrame:
    """Day, month and year of entry and birth, read from the digits of doi and dob1."""
    return df.withColumns(
        {
            "e_day": dates.day_part(F.col("doi")),
            "e_mo": dates.month_part(F.col("doi")),
            "e_yr": dates.year_part(F.col("doi")),
            "b_day": dates.day_part(F.col("dob1")),
            "b_mo": dates.month_part(F.col("dob1")),
            "b_yr": dates.year_part(F.col("dob1")),
        }
    )


def entry_age(df: DataFrame, rule: str = "legacy", name: str = "age_at_entry") -> DataFrame:
    """Add the entry age from the date parts (see ``functions.ages``)."""
    fn = {"legacy": ages.entry_age_legacy, "corrected": ages.entry_age_corrected}[rule]
    parts = [F.col(c) for c in ("e_yr", "e_mo", "e_day", "b_yr", "b_mo", "b_day")]
    return df.withColumn(name, fn(*parts))


def standardize_coverages(
    cov: DataFrame, dist_model: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """In-force coverages staged for the build: dates as integers, legacy rounding,
    sex, premium frequency and component codes, date parts and the distributor."""
    staged = round_amounts(cov, cfg.rounding)
    staged = with_distributor(staged, dist_model)
    staged = staged.select(
        "period",
        "polno",
        "packcode",
        "plan",
        dates.as_int(F.col("doi")).alias("doi"),
        dates.as_int(F.col("dob1")).alias("dob1"),
        "init_sa",
        "cur_sa",
        F.col("term").alias("coverterm"),
        F.col("term2").alias("payterm"),
        "ppstat",
        dates.as_int(F.col("iss_dte")).alias("iss_dte"),
        dates.as_int(F.col("eff_dte")).alias("eff_dte"),
        dates.as_int(F.col("key_dte")).alias("key_dte"),
        codes.sex_code(F.col("sex")).alias("sex"),
        codes.premium_frequency(F.col("mode"), F.col("plan")).alias("prem_freq"),
        dates.as_int(F.col("next_due")).alias("next_due"),
        "op",
        "ehp",
        "sub_risk",
        "eop",
        dates.as_int(F.col("exp_dte")).alias("exp_dte"),
        "ure_coi",
        F.col("ure_tt_unt").alias("unit"),
        F.col("att_age").alias("age"),
        F.col("ure_tt_uv").alias("val_units_a"),
        "dist",
        "branchcode",
        codes.component_name(F.col("plan")).alias("component"),
    )
    return with_date_parts(staged)


def with_defaults(df: DataFrame) -> DataFrame:
    """Constant fields of every model point that this portfolio does not use."""
    return df.withColumns(
        {
            "init_pols_if": F.lit(1),
            "annual_prem_xo_pc": F.lit(0),
            "loan_int_pc": F.lit(0),
            "add_term_m": F.lit(0),
            "gtd_min_db": F.lit(0),
            "rpr_ridc": F.lit(0),
            "pol_status": F.lit(0),
            "acc_clm": F.lit(0),
            "res_code": F.lit("N/A"),
            "csv_code": F.lit("N/A"),
            "product_port": F.lit("UL"),
            "mas_pol": F.lit(None).cast("int"),
            "indicator": F.lit(None).cast("int"),
        }
    )
