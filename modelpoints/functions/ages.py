"""Age at entry, nearest birthday, from the digit parts of entry and birth dates.

With ``y`` = entry year - birth year and ``m`` = entry month - birth month, the first
matching rule applies:

===========================  ==================================  ===========================
condition                    legacy rule                         corrected rule
===========================  ==================================  ===========================
born before 1940, Jan-Mar    y - 1                               (no such rule)
m > 6                        y + 1                               y + 1
m = 6                        y + 1 if birth day <= entry day     same
-6 < m < 6                   y                                   y
m = -6                       y - 1 if birth day >= entry day     y - 1 if birth day > entry day
m < -6                       y - 1                               y - 1
===========================  ==================================  ===========================

The legacy rule is what the projections are reconciled against, so it is the default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _age(e_yr, e_mo, e_day, b_yr, b_mo, b_day, legacy: bool) -> Column:
    y = e_yr - b_yr
    m = e_mo - b_mo
    rule = None
    if legacy:
        rule = F.when((b_yr < 1940) & (b_mo < 4), y - 1)
    half_year_behind = (b_day >= e_day) if legacy else (b_day > e_day)
    steps = [
        (m > 6, y + 1),
        (m == 6, F.when(b_day <= e_day, y + 1).otherwise(y)),
        ((m > -6) & (m < 6), y),
        (m == -6, F.when(half_year_behind, y - 1).otherwise(y)),
    ]
    for cond, value in steps:
        rule = F.when(cond, value) if rule is None else rule.when(cond, value)
    return rule.otherwise(y - 1).cast("int")


def entry_age_legacy(e_yr, e_mo, e_day, b_yr, b_mo, b_day) -> Column:
    return _age(e_yr, e_mo, e_day, b_yr, b_mo, b_day, legacy=True)


def entry_age_corrected(e_yr, e_mo, e_day, b_yr, b_mo, b_day) -> Column:
    return _age(e_yr, e_mo, e_day, b_yr, b_mo, b_day, legacy=False)
