"""Checks of the second portfolio's model points (one row per policy per month)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelpoints.operators.quality import non_positive_premiums, rows_with_nulls
from modelpoints.sources import read_gmdt

GMDT_COLUMNS_SQL = """polno, period, product, spcode, sex, age_at_entry, entry_year, pol_term_y,
  prem_freq, annual_prem, sum_assured, init_pols_if"""


def premium_validation(spark: SparkSession, tables_dir: str, period: int = 201812) -> DataFrame:
    """Rows of the month with a zero or negative annual premium."""
    return non_positive_premiums(read_gmdt(spark, tables_dir, period))


PREMIUM_VALIDATION_SQL = f"SELECT {GMDT_COLUMNS_SQL} FROM gmdt WHERE period = 201812 AND annual_prem <= 0"


def premium_validation_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every month with a zero or negative annual premium."""
    return non_positive_premiums(read_gmdt(spark, tables_dir))


PREMIUM_VALIDATION_ALL_PERIODS_SQL = f"SELECT {GMDT_COLUMNS_SQL} FROM gmdt WHERE annual_prem <= 0"


def gmdt_null_rows(spark: SparkSession, tables_dir: str, period: int = 201812) -> DataFrame:
    """Rows of the month with a null in any column."""
    return rows_with_nulls(read_gmdt(spark, tables_dir, period, undeclared=True))


GMDT_NULL_ROWS_SQL = f"SELECT {GMDT_COLUMNS_SQL} FROM gmdt WHERE period = 201812 AND (" + " OR ".join(
    f"{c.strip()} IS NULL" for c in GMDT_COLUMNS_SQL.split(",")
) + ")"
