"""Rounding and premium rules on decimal amounts (money stays decimal throughout)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
UNITS = "decimal(20,6)"


def money(c: Column) -> Column:
    return c.cast(MONEY)


def round_whole(c: Column) -> Column:
    """Round to whole units, halves away from zero."""
    return money(F.round(c, 0))


def floor_whole(c: Column) -> Column:
    return money(F.floor(c))


def legacy_unit_value(c: Column) -> Column:
    """Unit value to cents as the legacy system does: round(value - 0.00499, 2).

    Nearly a floor, but 1.23999 gives 1.24.
    """
    return money(F.round(c - F.lit(Decimal("0.00499")), 2))


def annualise(amount: Column, frequency: Column) -> Column:
    return money(amount * frequency)


def modal_total(op: Column, ehp: Column, eop: Column) -> Column:
    """Basic plus both extra premiums per payment; any null gives null."""
    return op + ehp + eop


def regular_mode_factor(mode: Column) -> Column:
    """Payments per year of a regular premium: Y 1, H 2, Q 4, M 12, else null."""
    return (
        F.when(mode == "Y", 1).when(mode == "H", 2).when(mode == "Q", 4).when(mode == "M", 12)
    ).cast("int")
