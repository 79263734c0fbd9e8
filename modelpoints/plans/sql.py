"""SQL (DuckDB dialect) shared by the statements that state what each report returns.

Each report module keeps the SQL that states what its report returns next to the
report's code; tests run that SQL in DuckDB over the same Parquet tables (registered
as views under their table names) and compare. These fragments are the common parts.
"""

# The month's extract with codes upper-cased and trailing blanks removed.
NORMALISED_EXTRACT_CTE = """
cov_all AS (
  SELECT polno, upper(rtrim(plan)) AS plan, upper(rtrim(packcode)) AS packcode,
         upper(rtrim(partner)) AS partner, branchcode, upper(rtrim(ppstat)) AS ppstat,
         upper(rtrim(mode)) AS mode, upper(rtrim(sex)) AS sex, doi, dob1, iss_dte, eff_dte,
         key_dte, next_due, exp_dte, init_sa, cur_sa, op, ehp, eop, sub_risk, term, term2,
         att_age, ure_coi, ure_tt_unt, ure_tt_uv, period, extracted_at
  FROM struc_ul
),
cov_month AS (SELECT * FROM cov_all WHERE period = 201902),
cov AS (SELECT * FROM cov_month WHERE ppstat = 'IF')
"""

# Lookups with normalised codes.
NORMALISED_LOOKUPS_CTE = """
dm AS (SELECT upper(rtrim(partner)) AS partner, upper(rtrim(dist)) AS dist FROM ul_dist_model),
sp AS (SELECT upper(rtrim(dist)) AS dist, spcode FROM spcode),
um AS (
  SELECT upper(rtrim(packcode)) AS packcode, upper(rtrim(product)) AS product,
         upper(rtrim(dist)) AS dist, prod_name, prod_name_repriced, pol_term,
         pol_trm_age_ind, prm_term, prm_trm_age_ind
  FROM ul_model
)
"""

# Date parts read from the digits of doi and dob1.
DATE_PARTS_CTE = """
parts AS (
  SELECT *,
    CAST(right(CAST(CAST(doi AS INTEGER) AS VARCHAR), 2) AS INTEGER) AS e_day,
    CAST(left(right(CAST(CAST(doi AS INTEGER) AS VARCHAR), 4), 2) AS INTEGER) AS e_mo,
    CAST(left(CAST(CAST(doi AS INTEGER) AS VARCHAR), 4) AS INTEGER) AS e_yr,
    CAST(right(CAST(CAST(dob1 AS INTEGER) AS VARCHAR), 2) AS INTEGER) AS b_day,
    CAST(left(right(CAST(CAST(dob1 AS INTEGER) AS VARCHAR), 4), 2) AS INTEGER) AS b_mo,
    CAST(left(CAST(CAST(dob1 AS INTEGER) AS VARCHAR), 4) AS INTEGER) AS b_yr
  FROM cov
)
"""

# Legacy entry age over the parts CTE.
LEGACY_AGE_SQL = """CAST(CASE
    WHEN b_yr < 1940 AND b_mo < 4 THEN e_yr - b_yr - 1
    WHEN e_mo - b_mo > 6 THEN e_yr - b_yr + 1
    WHEN e_mo - b_mo = 6 THEN CASE WHEN b_day <= e_day THEN e_yr - b_yr + 1 ELSE e_yr - b_yr END
    WHEN e_mo - b_mo > -6 AND e_mo - b_mo < 6 THEN e_yr - b_yr
    WHEN e_mo - b_mo = -6 THEN CASE WHEN b_day >= e_day THEN e_yr - b_yr - 1 ELSE e_yr - b_yr END
    ELSE e_yr - b_yr - 1 END AS INTEGER)"""

# Corrected entry age over the parts CTE.
CORRECTED_AGE_SQL = """CAST(CASE
    WHEN e_mo - b_mo > 6 THEN e_yr - b_yr + 1
    WHEN e_mo - b_mo = 6 THEN CASE WHEN b_day <= e_day THEN e_yr - b_yr + 1 ELSE e_yr - b_yr END
    WHEN e_mo - b_mo > -6 AND e_mo - b_mo < 6 THEN e_yr - b_yr
    WHEN e_mo - b_mo = -6 THEN CASE WHEN b_day > e_day THEN e_yr - b_yr - 1 ELSE e_yr - b_yr END
    ELSE e_yr - b_yr - 1 END AS INTEGER)"""

# Payments per year.
PREM_FREQ_SQL = """CAST(CASE
    WHEN mode = 'S' OR mode = 'Y' OR right(plan, 2) = 'TD' THEN 1
    WHEN mode = 'H' THEN 2 WHEN mode = 'Q' THEN 4 WHEN mode = 'M' THEN 12 END AS INTEGER)"""

EXTRACT_COLUMNS_SQL = """polno, plan, packcode, partner, branchcode, ppstat, mode, sex, doi, dob1,
  iss_dte, eff_dte, key_dte, next_due, exp_dte, init_sa, cur_sa, op, ehp, eop, sub_risk, term,
  term2, att_age, ure_coi, ure_tt_unt, ure_tt_uv, period, extracted_at"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
