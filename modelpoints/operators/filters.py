"""Row selection on the coverage extract."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.functions.codes import plan_component, plan_family

IN_FORCE = "IF"


def in_force(extract: DataFrame) -> DataFrame:
    """Coverages whose status is in force; a null status is not."""
    return extract.where(F.col("ppstat") == IN_FORCE)


def select_plans(
    cov: DataFrame,
    families: Iterable[str] | None = None,
    components: Iterable[str] | None = None,
) -> DataFrame:
    """Coverages whose plan starts with one of ``families`` and/or whose characters
    three and four are one of ``components``. Null plans never match."""
    cond = F.lit(True)
    if families is not None:
        cond = cond & plan_family(F.col("plan")).isin(*families)
    if components is not None:
        cond = cond & plan_component(F.col("plan")).isin(*components)
    return cov.where(cond & F.col("plan").isNotNull())


def exclude_plans(df: DataFrame, plans: Iterable[str], column: str = "plan") -> DataFrame:
    """Drop the listed plans and, like SQL's NOT IN, rows whose plan is null."""
    return df.where(~F.col(column).isin(*plans))
