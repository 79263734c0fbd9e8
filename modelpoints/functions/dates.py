"""Dates stored as yyyymmdd numbers.

The extract never validates its dates, so the day, month and year parts are read from
the digits. Only the product-name rule parses a date, and it fails on an impossible
one, exactly as the legacy build does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_int(c: Column) -> Column:
    return c.cast("int")


def _digits(c: Column) -> Column:
    return c.cast("int").cast("string")


def day_part(c: Column) -> Column:
    """Last two digits."""
    return F.right(_digits(c), F.lit(2)).cast("int")


def month_part(c: Column) -> Column:
    """The two digits before the day."""
    return F.left(F.right(_digits(c), F.lit(4)), F.lit(2)).cast("int")


def year_part(c: Column) -> Column:
    """First four digits."""
    return F.left(_digits(c), F.lit(4)).cast("int")


def parse_yyyymmdd(c: Column) -> Column:
    """The date a yyyymmdd number names; an impossible date raises an error."""
    return F.to_date(_digits(c), "yyyyMMdd")


def is_valid_yyyymmdd(c: Column) -> Column:
    """True when the number is a real calendar date written as eight digits."""
    digits = _digits(c)
    return (F.length(digits) == 8) & F.try_to_timestamp(digits, F.lit("yyyyMMdd")).isNotNull()


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")
