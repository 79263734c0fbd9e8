"""Declared schemas of the input tables and the column lists of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

STRUC_UL = T.StructType(
    [
        T.StructField("polno", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("packcode", T.StringType()),
        T.StructField("partner", T.StringType()),
        T.StructField("branchcode", T.StringType()),
        T.StructField("ppstat", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("doi", T.DecimalType(8, 0)),
        T.StructField("dob1", T.DecimalType(8, 0)),
        T.StructField("iss_dte", T.DecimalType(8, 0)),
        T.StructField("eff_dte", T.DecimalType(8, 0)),
        T.StructField("key_dte", T.DecimalType(8, 0)),
        T.StructField("next_due", T.DecimalType(8, 0)),
        T.StructField("exp_dte", T.DecimalType(8, 0)),
        T.StructField("init_sa", T.DecimalType(18, 2)),
        T.StructField("cur_sa", T.DecimalType(18, 2)),
        T.StructField("op", T.DecimalType(18, 2)),
        T.StructField("ehp", T.DecimalType(18, 2)),
        T.StructField("eop", T.DecimalType(18, 2)),
        T.StructField("sub_risk", T.DecimalType(9, 2)),
        T.StructField("term", T.IntegerType()),
        T.StructField("term2", T.IntegerType()),
        T.StructField("att_age", T.IntegerType()),
        T.StructField("ure_coi", T.DecimalType(18, 2)),
        T.StructField("ure_tt_unt", T.DecimalType(20, 6)),
        T.StructField("ure_tt_uv", T.DecimalType(20, 6)),
        T.StructField("period", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)

GMDT = T.StructType(
    [
        T.StructField("polno", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("spcode", T.IntegerType()),
        T.StructField("sex", T.IntegerType()),
        T.StructField("age_at_entry", T.IntegerType()),
        T.StructField("entry_year", T.IntegerType()),
        T.StructField("pol_term_y", T.IntegerType()),
        T.StructField("prem_freq", T.IntegerType()),
        T.StructField("annual_prem", T.DecimalType(18, 2)),
        T.StructField("sum_assured", T.DecimalType(18, 2)),
        T.StructField("init_pols_if", T.IntegerType()),
    ]
)

UL_DIST_MODEL = T.StructType(
    [T.StructField("partner", T.StringType()), T.StructField("dist", T.StringType())]
)

SPCODE = T.StructType(
    [T.StructField("dist", T.StringType()), T.StructField("spcode", T.IntegerType())]
)

UL_MODEL = T.StructType(
    [
        T.StructField("packcode", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("dist", T.StringType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("prod_name_repriced", T.StringType()),
        T.StructField("pol_term", T.IntegerType()),
        T.StructField("pol_trm_age_ind", T.IntegerType()),
        T.StructField("prm_term", T.IntegerType()),
        T.StructField("prm_trm_age_ind", T.IntegerType()),
    ]
)

VAL_DATE = T.StructType(
    [T.StructField("period", T.IntegerType()), T.StructField("end_date_e", T.DateType())]
)

# The product lookup's dated versions.
UL_MODEL_HISTORY = T.StructType([*UL_MODEL.fields, T.StructField("valid_from", T.DateType())])

# Model points of the older system.
LEGACY_POINTS = T.StructType(
    [
        T.StructField("polno", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("age_at_entry", T.IntegerType()),
        T.StructField("annual_prem", T.DecimalType(18, 2)),
        T.StructField("sum_assured", T.DecimalType(18, 2)),
        T.StructField("val_units", T.DecimalType(18, 2)),
    ]
)

TABLES = {
    "struc_ul": STRUC_UL,
    "gmdt": GMDT,
    "ul_dist_model": UL_DIST_MODEL,
    "spcode": SPCODE,
    "ul_model": UL_MODEL,
    "val_date": VAL_DATE,
    "ul_model_history": UL_MODEL_HISTORY,
    "legacy_points": LEGACY_POINTS,
}

# Code columns of the extract that compare upper-cased without trailing blanks.
EXTRACT_CODE_COLUMNS = ("plan", "packcode", "partner", "ppstat", "mode", "sex")

# Code columns of the lookups, normalised the same way.
LOOKUP_CODE_COLUMNS = {
    "ul_dist_model": ("partner", "dist"),
    "spcode": ("dist",),
    "ul_model": ("packcode", "product", "dist"),
}

EXTRACT_COLUMNS = tuple(f.name for f in STRUC_UL.fields)
UL_MODEL_COLUMNS = tuple(f.name for f in UL_MODEL.fields)

# Columns of the lookup audit: six extract fields, the channel code, then the product lookup.
AUDIT_COLUMNS = (
    "polno",
    "packcode_orig",
    "plan",
    "partner",
    "branchcode",
    "ppstat",
    "spcode",
) + UL_MODEL_COLUMNS

# The 53 model-point columns in the order the projection system reads them.
MODEL_POINT_COLUMNS = (
    "spcode", "age_at_entry", "annual_prem_b", "annual_prem_xh", "annual_prem_xo",
    "annual_prem_xh_pc", "annual_prem_xo_pc", "annual_prem", "entry_day", "entry_month",
    "entry_year", "init_pols_if", "pol_term_y", "prem_paybl_y", "prem_freq", "sex",
    "sum_assured", "dist", "product", "package_code", "re_ind", "rpr_reass_pc", "filename",
    "polno", "loan_int_pc", "add_term_m", "gtd_min_db", "rpr_ridc", "res_code", "alloc_pc",
    "val_units", "csv_code", "init_sa", "no_unit", "policy_status", "acc_clm", "sa_basic",
    "channel_code", "annual_prem_b_a", "annual_prem_b_c", "annual_prem_xh_a",
    "annual_prem_xh_c", "annual_prem_xo_a", "annual_prem_xo_c", "annual_prem_a",
    "annual_prem_c", "sum_assured_a", "sum_assured_c", "val_units_a", "val_units_c",
    "init_sa_a", "init_sa_c", "nb_ind",
)
