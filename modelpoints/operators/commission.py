"""Commission tiers of the RU5/RU6 packages sold by partner SC.

A policy qualifies when it holds an HI rider of at least the minimum sum assured and a
CM rider, both sold by the tier partner under a tier package. Each CM rider of such a
policy is paired with each regular-premium base row of the policy; the pair's tier code
is the rider's package plus B, C or D by the base's annualised premium, or null when
the rider's sum assured is below min(3 x premium, cap). All amounts here are raw.

The pairing keeps every (rider, base) combination, and the model-point build joins
every tier row to every coverage of the policy: two CM riders double the policy's
model points. This is the behaviour the projection system was calibrated against;
``tier_fanout_policies`` lists the policies it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions.amounts import modal_total, money, regular_mode_factor
from modelpoints.functions.codes import plan_component, plan_family
from modelpoints.operators import KEYS


def _sold_under_tier(cfg: RunConfig):
    return (F.col("partner") == cfg.tier_partner) & F.col("packcode").isin(*cfg.tier_packages)


def qualifying_hi_rider(cfg: RunConfig = RunConfig()):
    """An HI rider of at least the minimum sum assured sold under a tier package."""
    return (
        (plan_family(F.col("plan")) == "HI")
        & (F.col("init_sa") >= F.lit(cfg.tier_min_hi_sa))
        & _sold_under_tier(cfg)
    )


def qualifying_cm_rider(cfg: RunConfig = RunConfig()):
    """A CM rider sold under a tier package."""
    return (plan_family(F.col("plan")) == "CM") & _sold_under_tier(cfg)


def dual_rider_policies(cov: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Distinct (period, polno) holding a qualifying HI rider and a CM rider.

    One pass with a partial aggregation counts both kinds of rider per policy, which
    gives the set intersection of the two policy lists without a second scan.
    """
    hi, cm = qualifying_hi_rider(cfg), qualifying_cm_rider(cfg)
    return (
        cov.where(hi | cm)
        .groupBy(*KEYS)
        .agg(F.count(F.when(hi, 1)).alias("_hi"), F.count(F.when(cm, 1)).alias("_cm"))
        .where((F.col("_hi") > 0) & (F.col("_cm") > 0))
        .select(*KEYS)
    )


def qualifying_base_premium(
    cov: DataFrame, policies: DataFrame, cfg: RunConfig = RunConfig()
) -> DataFrame:
    """Regular-premium base rows (characters 3-4 LD) sold by the tier partner, of the
    qualifying policies, with the annualised premium ``rpul_base_prem``."""
    bases = cov.where(
        (plan_component(F.col("plan")) == "LD")
        & (F.col("mode") != "S")
        & (F.col("partner") == cfg.tier_partner)
    ).join(policies, list(KEYS), "left_semi")
    return bases.select(
        *KEYS,
        "packcode",
        "plan",
        "init_sa",
        "op",
        "mode",
        money(
            modal_total(F.col("op"), F.col("ehp"), F.col("eop")) * regular_mode_factor(F.col("mode"))
        ).alias("rpul_base_prem"),
    )


def qualifying_riders(cov: DataFrame, policies: DataFrame) -> DataFrame:
    """Every CM row of the qualifying policies, whoever sold it."""
    return (
        cov.where(plan_family(F.col("plan")) == "CM")
        .join(policies, list(KEYS), "left_semi")
        .select(*KEYS, "packcode", "plan", "init_sa")
    )


def pair_rider_with_base(riders: DataFrame, bases: DataFrame) -> DataFrame:
    """Each rider row with the premium of each base row of its policy."""
    return riders.join(bases.select(*KEYS, "rpul_base_prem"), list(KEYS), "inner")


def commission_tier(pairs: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """(period, polno, rpul_packcode) for each rider-base pair."""
    ap = F.col("rpul_base_prem")
    sa = F.col("init_sa")
    multiple = ap * cfg.tier_premium_multiple
    minimum = F.when(multiple > F.lit(cfg.tier_sa_cap), F.lit(cfg.tier_sa_cap)).otherwise(multiple)
    code = (
        F.when(sa < minimum, F.lit(None).cast("string"))
        .when(ap < F.lit(cfg.tier_band_low), F.concat(F.col("packcode"), F.lit("B")))
        .when(ap >= F.lit(cfg.tier_band_high), F.concat(F.col("packcode"), F.lit("D")))
        .otherwise(F.concat(F.col("packcode"), F.lit("C")))
    )
    return pairs.select(*KEYS, code.alias("rpul_packcode"))


def commission_packages(
    cov: DataFrame, cfg: RunConfig = RunConfig(), policies: DataFrame | None = None
) -> DataFrame:
    """The tier table: one row per qualifying CM rider and base row pair.

    ``policies`` are the dual-rider policies when already computed elsewhere.
    """
    if policies is None:
        policies = dual_rider_policies(cov, cfg)
    pairs = pair_rider_with_base(
        qualifying_riders(cov, policies), qualifying_base_premium(cov, policies, cfg)
    )
    return commission_tier(pairs, cfg)


def tier_row_counts(cov: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """(period, polno, tier_rows): how many tier rows each qualifying policy gets,
    computed from rider and base counts without forming the pairs."""
    policies = dual_rider_policies(cov, cfg)
    riders = qualifying_riders(cov, policies).groupBy(*KEYS).agg(F.count("*").alias("_r"))
    bases = (
        qualifying_base_premium(cov, policies, cfg).groupBy(*KEYS).agg(F.count("*").alias("_b"))
    )
    return riders.join(bases, list(KEYS)).select(
        *KEYS, (F.col("_r") * F.col("_b")).cast("bigint").alias("tier_rows")
    )
