"""The monthly extracts folded into one history of coverages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.plans.sql import NORMALISED_EXTRACT_CTE, with_ctes
from modelpoints.sources import read_snapshot

# What describes a coverage until someone changes it. The other columns of the extract move by
# themselves every month.
STATE_COLUMNS = (
    "polno", "plan", "packcode", "partner", "branchcode", "ppstat", "mode", "sex", "doi", "dob1",
    "iss_dte", "eff_dte", "exp_dte", "init_sa", "op", "ehp", "eop", "sub_risk", "term", "term2",
)


def fold_months(extract: DataFrame) -> DataFrame:
    """One row per state of a coverage and unbroken run of months that hold it.

    The months of a state are few, so they are gathered in one array (a single shuffle, with
    repeats reduced before it) and cut into runs there.
    """
    month = F.floor(F.col("period") / 100) * 12 + F.col("period") % 100 - 1
    period = lambda m: (F.floor(m / 12) * 100 + m % 12 + 1).cast("int")
    months = F.col("months")
    first = F.sort_array(F.filter(months, lambda m: ~F.array_contains(months, m - 1)))
    last = F.sort_array(F.filter(months, lambda m: ~F.array_contains(months, m + 1)))
    runs = F.zip_with(first, last, lambda a, b: F.struct(period(a).alias("first_period"), period(b).alias("last_period")))
    return (
        extract.groupBy(*STATE_COLUMNS)
        .agg(F.collect_set(month).alias("months"))
        .select(*STATE_COLUMNS, F.inline(runs))
    )


def coverage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a coverage had, once, with the first and last month that held it."""
    return fold_months(read_snapshot(spark, tables_dir))


_STATE = ", ".join(STATE_COLUMNS)

COVERAGE_HISTORY_SQL = with_ctes(NORMALISED_EXTRACT_CTE) + f"""
SELECT {_STATE}, min(period) AS first_period, max(period) AS last_period
FROM (SELECT *, month - row_number() OVER (PARTITION BY {_STATE} ORDER BY month) AS run
      FROM (SELECT DISTINCT {_STATE}, period, period // 100 * 12 + period % 100 AS month FROM cov_all))
GROUP BY {_STATE}, run"""
