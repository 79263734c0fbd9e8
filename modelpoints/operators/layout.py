"""Reinsurance fields and the final 53-column model-point layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions.reinsurance import reinsurance_flag, reinsured_percentage
from modelpoints.operators.valuation import resolve_terms
from modelpoints.schemas import MODEL_POINT_COLUMNS


def with_reinsurance(df: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """``re_ind`` and ``rpr_reass_pc`` from the product and the merged sum assured."""
    sa = F.col("cur_sa_total")
    return df.withColumns(
        {
            "re_ind": reinsurance_flag(F.col("product"), sa, cfg),
            "rpr_reass_pc": reinsured_percentage(F.col("product"), sa, cfg),
        }
    )


def model_point_layout(df: DataFrame, keep_period: bool = False) -> DataFrame:
    """The 53 model-point columns in order (``period`` first when kept)."""
    renamed = df.withColumnRenamed("pol_status", "policy_status")
    cols = list(MODEL_POINT_COLUMNS)
    return renamed.select(*(["period"] if keep_period else []), *cols)


def finish_model_points(enriched: DataFrame, cfg: RunConfig = RunConfig(), keep_period: bool = False) -> DataFrame:
    """Fold savings parts, resolve terms, add reinsurance and lay out the columns."""
    from modelpoints.operators.savings import fold_savings

    return model_point_layout(with_reinsurance(resolve_terms(fold_savings(enriched)), cfg), keep_period)
