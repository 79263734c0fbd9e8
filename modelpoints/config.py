"""Run parameters of the model-point build, with the values the legacy process uses."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class RunConfig:
    """Constants of one month-end run.

    The defaults are the business values of the unit-linked portfolio: the premium
    allocation rule, the commission-tier rule, the repricing date and the reinsurance
    retentions. Change them here rather than in the operators.
    """

    period: int = 201902
    # Rounding of sums assured to whole units and flooring of the basic premium.
    rounding: bool = True
    # Premium allocation: 95% below the threshold, 97% from it on and for the exempt product.
    allocation_threshold: Decimal = Decimal("500000")
    allocation_low_pc: int = 95
    allocation_high_pc: int = 97
    allocation_exempt_product: str = "U_SULT"
    # Commission tiers: partner, packages and minimum HI rider sum assured that qualify.
    tier_partner: str = "SC"
    tier_packages: tuple[str, ...] = ("RU5", "RU6")
    tier_min_hi_sa: Decimal = Decimal("10000")
    # CM rider sum assured must reach min(multiple x base premium, cap).
    tier_premium_multiple: int = 3
    tier_sa_cap: Decimal = Decimal("10000000")
    # Base premium bands: B below the first edge, D from the second edge, C between.
    tier_band_low: Decimal = Decimal("500000")
    tier_band_high: Decimal = Decimal("2000000")
    # Entries from this date on use the repriced product file name.
    repricing_date: dt.date = dt.date(2018, 5, 15)
    # Reinsurance: R1LD retention, and the two CM caps (quarter and three quarters of SA).
    r1ld_retention: Decimal = Decimal("2500000")
    cm_quarter_cap: Decimal = Decimal("500000")
    cm_three_quarter_cap: Decimal = Decimal("1500000")
    # Age rule: "legacy" reproduces the older system, "corrected" is the fixed rule.
    age_rule: str = "legacy"
    # Skew handling of joins keyed by policy: a policy with at least this many rows in
    # one month is split over several tasks, each taking about this many rows.
    hot_key_rows: int = 2_000_000
    # Upper bound on rows of a table that may be broadcast to every executor.
    broadcast_max_rows: int = 1_000_000
