"""Code normalisation and the rules that read plan, mode and sex codes.

A plan code is a two-character family (R1, R3, R5, R7, HI, CM) followed by a
two-character component (LD basic, PD protection, SD savings, ID increase, TD top-up,
LA and LT attached benefits, or a rider number).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(c: Column) -> Column:
    """Upper-case and drop trailing blanks; leading blanks and inner text stay."""
    return F.upper(F.rtrim(c))


def normalise_codes(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalised(F.col(c)) for c in present})


def plan_family(plan: Column) -> Column:
    """First two characters of the plan."""
    return F.left(plan, F.lit(2))


def plan_suffix(plan: Column) -> Column:
    """Last two characters of the plan (differs from ``plan_component`` for long codes)."""
    return F.right(plan, F.lit(2))


def plan_component(plan: Column) -> Column:
    """Characters three and four of the plan."""
    return F.substring(plan, 3, 2)


BASE_COMPONENTS = ("LD", "PD", "SD")
PROTECTION_PLAN = "R7PD"
SAVINGS_PLAN = "R7SD"


def is_base_by_component(plan: Column) -> Column:
    """Base coverage judged by characters three and four: basic, protection or savings."""
    return plan_component(plan).isin(*BASE_COMPONENTS)


def is_base_by_suffix(plan: Column) -> Column:
    """Base coverage judged by the last two characters."""
    return plan_suffix(plan).isin(*BASE_COMPONENTS)


def sex_code(sex: Column) -> Column:
    """0 for male, 1 for female, null otherwise."""
    return F.when(sex == "M", 0).when(sex == "F", 1).cast("int")


def premium_frequency(mode: Column, plan: Column) -> Column:
    """Payments per year: 1 for single or yearly premiums and for every top-up plan
    (top-ups often carry their base policy's mode), 2 half-yearly, 4 quarterly,
    12 monthly, null for unknown modes."""
    return (
        F.when((mode == "S") | (mode == "Y") | (plan_suffix(plan) == "TD"), 1)
        .when(mode == "H", 2)
        .when(mode == "Q", 4)
        .when(mode == "M", 12)
        .cast("int")
    )


def component_name(plan: Column) -> Column:
    """Name of the coverage component from the last two plan characters."""
    suffix = plan_suffix(plan)
    return (
        F.when(suffix == "LD", "Basic")
        .when(suffix == "ID", "Increase")
        .when(suffix == "TD", "Topup")
        .when(suffix == "LA", "Basic-ADB")
        .when(suffix == "LT", "Basic-TPD")
    )
