"""Model points compared with those of the older system.

The build copies that system's rounding and age rules so that both can be compared. Its table
has no unique key: a policy may hold a product many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelpoints.config import RunConfig
from modelpoints.functions.codes import normalise_codes
from modelpoints.operators.matching import unmatched_pairs
from modelpoints.plans.model_points import MODEL_POINTS_ALL_PERIODS_SQL, model_points_for
from modelpoints.sources import read_table
from modelpoints.sources.tables import bounded_broadcast

_KEYS = ("period", "polno", "product")
# Compared fields, in the order in which rows of a policy and product are sorted.
_FIELDS = ("sum_assured", "annual_prem", "val_units", "age_at_entry")
_SHOWN = ("age_at_entry", "annual_prem", "sum_assured", "val_units")
# Rows that differ pair by equal sum assured first, then by equal premium, then by position.
_ROUNDS = (("sum_assured",), ("annual_prem",), ())


def compare_points(ours: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every difference between two tables of model points, once.

    Points pair one to one within month, policy and product. The result has a row for each pair
    that differs (``differs``) and each point without a partner (``ours_only``, ``legacy_only``).
    """
    pairs = unmatched_pairs(ours, legacy, _KEYS, _FIELDS, _ROUNDS)
    status = F.when(F.col("right").isNull(), "ours_only").when(F.col("left").isNull(), "legacy_only").otherwise("differs")
    fields = [F.col(f"{side}.{f}").alias(f"{name}_{f}") for f in _SHOWN for side, name in (("left", "our"), ("right", "legacy"))]
    return pairs.select(*_KEYS, status.alias("status"), *fields)


def legacy_system_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between our model points and the older system's, for each of its months."""
    legacy = normalise_codes(read_table(spark, tables_dir, "legacy_points"), ["product"])
    months = bounded_broadcast(legacy.select("period").distinct(), RunConfig().broadcast_max_rows)
    ours = model_points_for(spark, tables_dir, None, keep_period=True, dated=False)
    return compare_points(ours.join(months, "period", "left_semi"), legacy)


def _round_sql(number: int, agreeing: tuple[str, ...]) -> str:
    """One round: both sides numbered in order; equal numbers pair, the others go on."""
    within = ", ".join([*_KEYS, *agreeing])
    order = ", ".join(f"{f} NULLS FIRST" for f in _FIELDS)
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM t.{c}" for c in (*_KEYS, *agreeing, "n"))
    numbered = f"SELECT *, row_number() OVER (PARTITION BY {within} ORDER BY {order}) AS n FROM"
    keys = ", ".join(f"coalesce(o.{k}, t.{k}) AS {k}" for k in _KEYS)
    fields = ", ".join(f"o.{f} AS our_{f}, t.{f} AS legacy_{f}" for f in _SHOWN)
    columns = ", ".join(_KEYS)
    rest = [
        f"{side}{number + 1} AS (SELECT {columns}, {', '.join(f'{name}_{f} AS {f}' for f in _FIELDS)} "
        f"FROM met{number} WHERE status = '{name}_alone')"
        for side, name in (("o", "our"), ("t", "legacy"))
    ]
    return f"""
met{number} AS (
  SELECT {keys}, CASE WHEN t.n IS NULL THEN 'our_alone' WHEN o.n IS NULL THEN 'legacy_alone' ELSE 'differs' END AS status,
    {fields}
  FROM ({numbered} o{number}) o FULL JOIN ({numbered} t{number}) t ON {same}),
{", ".join(rest)}"""


LEGACY_SYSTEM_COMPARISON_SQL = f"""
WITH ours AS (SELECT {", ".join((*_KEYS, *_FIELDS))} FROM ({MODEL_POINTS_ALL_PERIODS_SQL})
              WHERE period IN (SELECT period FROM legacy_points)),
theirs AS (SELECT period, polno, upper(rtrim(product)) AS product, {", ".join(_FIELDS)} FROM legacy_points),
o0 AS (SELECT * FROM ours EXCEPT ALL SELECT * FROM theirs),
t0 AS (SELECT * FROM theirs EXCEPT ALL SELECT * FROM ours),
{",".join(_round_sql(i, r) for i, r in enumerate(_ROUNDS))}
SELECT * FROM met0 WHERE status = 'differs' UNION ALL SELECT * FROM met1 WHERE status = 'differs'
UNION ALL SELECT * REPLACE (CASE status WHEN 'our_alone' THEN 'ours_only' WHEN 'legacy_alone' THEN 'legacy_only'
                            ELSE status END AS status) FROM met2"""
