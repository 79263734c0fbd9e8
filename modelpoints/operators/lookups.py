"""Joins of coverages to the hand-kept lookups.

Lookup rows are never de-duplicated: a key present k times yields k rows, because the
model points must match what the projection system was given. ``lookup_duplicate_keys``
reports such keys. Misses keep the coverage with null lookup fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.schemas import UL_MODEL_COLUMNS


def with_distributor(df: DataFrame, dist_model: DataFrame) -> DataFrame:
    """Add ``dist`` by selling partner."""
    d = dist_model.select(F.col("partner").alias("_lk_partner"), F.col("dist"))
    return df.join(d, df["partner"] == d["_lk_partner"], "left").drop("_lk_partner")


def with_channel(df: DataFrame, spcode: DataFrame) -> DataFrame:
    """Add ``spcode`` by distributor; ``channel_code`` is the same value."""
    s = spcode.select(F.col("dist").alias("_lk_dist"), F.col("spcode"))
    return (
        df.join(s, df["dist"] == s["_lk_dist"], "left")
        .drop("_lk_dist")
        .withColumn("channel_code", F.col("spcode"))
    )


def with_product_model(
    df: DataFrame, ul_model: DataFrame, prefix: str = "", plan_col: str = "plan"
) -> DataFrame:
    """Add the product lookup by (package, plan, distributor).

    The lookup's own key columns are kept under ``prefix`` (empty prefix keeps only the
    name and term fields); with a prefix every lookup column is added as ``prefix+name``.
    """
    columns = ul_model.columns if prefix else UL_MODEL_COLUMNS
    renamed = ul_model.select([F.col(f"`{c}`").alias(f"_lk_{c}") for c in columns])
    cond = (
        (df["packcode"] == renamed["_lk_packcode"])
        & (df[plan_col] == renamed["_lk_product"])
        & (df["dist"] == renamed["_lk_dist"])
    )
    joined = df.join(renamed, cond, "left")
    keep_keys = bool(prefix)
    out = []
    for c in columns:
        if c in ("packcode", "product", "dist") and not keep_keys:
            continue
        out.append(F.col(f"`_lk_{c}`").alias(f"{prefix}{c}"))
    return joined.select(*[F.col(c) for c in df.columns], *out)


def audit_join(cov: DataFrame, dist_model: DataFrame, spcode: DataFrame, ul_model: DataFrame) -> DataFrame:
    """Coverage joined to all three lookups, laid out for inspection: six extract
    fields, the channel code, then every product-lookup column as matched (so ``dist``
    is null whenever the product lookup misses), undeclared ones included. A lookup column
    named like an extract field gets the ending ``_model``."""
    staged = with_channel(with_distributor(cov, dist_model), spcode)
    staged = with_product_model(staged, ul_model, prefix="m_")
    fields = ["period", "polno", "packcode_orig", "plan", "partner", "branchcode", "ppstat", "spcode"]
    return staged.select(
        *[F.col(f.removesuffix("_orig")).alias(f) for f in fields],
        *[F.col(f"`m_{c}`").alias(f"{c}_model" if c.lower() in fields else c) for c in ul_model.columns],
    )
