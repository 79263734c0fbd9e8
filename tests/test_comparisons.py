"""Matching, running totals, threshold changes and catch-ups on rows made up for the tests."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from modelpoints.operators import matching, running
from modelpoints.operators.filters import in_force
from modelpoints.plans import catch_up, model_points, thresholds
from modelpoints.sources import read_snapshot
from table_helpers import assert_same_rows


def test_running_totals_over_a_key_that_fills_many_ranges(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "a", "a", "a", "b"]), i, rng.randint(0, 9)) for i in range(3000)]
    table = spark.createDataFrame(rows, "key string, place int, n int").repartition(5)
    got = running.with_running_totals(table, ["key"], [F.col("place")], {"total": F.col("n"), "row": F.lit(1)})
    sums, numbers, expected = {}, {}, []
    for key, place, n in rows:
        sums[key] = sums.get(key, 0) + n
        numbers[key] = numbers.get(key, 0) + 1
        expected.append((key, place, n, sums[key], numbers[key]))
    assert_same_rows(got.collect(), expected)


SHARED = "policy string, a int, b int"


@pytest.mark.parametrize(
    "left, right, expected",
    [
        ([(1, 1), (1, 1), (None, 2)], [(1, 1), (1, 1), (None, 2)], []),
        ([(1, 1), (1, 1)], [(1, 1)], [((1, 1), None)]),
        ([(5, 1), (7, 2)], [(7, 9), (5, 8)], [((5, 1), (5, 8)), ((7, 2), (7, 9))]),
        ([(5, 1), (None, 3)], [(None, 4), (6, 2)], [((None, 3), (None, 4)), ((5, 1), (6, 2))]),
        ([(5, 1), (5, 2)], [(5, 3), (5, 4), (5, 5)], [((5, 1), (5, 3)), ((5, 2), (5, 4)), (None, (5, 5))]),
    ],
)
def test_rows_without_a_key_pair_by_least_difference(spark, left, right, expected):
    tables = [spark.createDataFrame([("p", *row) for row in rows], SHARED) for rows in (left, right)]
    pairs = matching.unmatched_pairs(*tables, ["policy"], ["a", "b"], [["a"], []]).collect()
    found = [tuple(None if side is None else tuple(side) for side in (r["left"], r["right"])) for r in pairs]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_a_point_on_both_sides_changes_nothing(spark):
    rows = [("p", 5, 1), ("p", 6, 1), ("q", 5, 2)]
    ours, theirs = spark.createDataFrame(rows, SHARED), spark.createDataFrame([("p", 5, 9), ("q", None, 2)], SHARED)
    both = spark.createDataFrame([("p", 5, 5), ("q", 5, 2)], SHARED)

    def compared(a, b):
        return matching.unmatched_pairs(a, b, ["policy"], ["a", "b"], [["a"], []]).collect()

    assert sorted(compared(ours, theirs), key=str) == sorted(compared(ours.union(both), theirs.union(both)), key=str)


def test_limits_on_either_side_of_the_present_one(spark):
    amounts = [(p, Decimal(a)) for p, a in (("p", 80), ("p", 90), ("q", 100), ("r", 100), ("r", 120), ("s", 120))]
    for low_at_limit, expected in (
        (False, {80: (1, 2, 170), 90: (1, 1, 90), 100: (0, 0, 0), 120: (2, 2, 200)}),
        (True, {80: (3, 3, 290), 90: (2, 2, 200), 100: (0, 0, 0), 120: (2, 2, 240)}),
    ):
        rows = spark.createDataFrame([(*r, Decimal(100)) for r in amounts], "polno string, amount decimal(18,2), present decimal(18,2)")
        found = thresholds.side_changes(rows.withColumns({"rule": F.lit("x"), "low_at_limit": F.lit(low_at_limit)}))
        got = {int(r["new_limit"]): (r["policies_changed"], r["rows_changed"], int(r["amount_changed"])) for r in found.collect()}
        assert got == expected


def test_catch_up_builds_only_changed_policies(spark, small_dir, tmp_path):
    extract = read_snapshot(spark, small_dir)
    changed = [r["polno"] for r in in_force(extract).select("polno").distinct().orderBy("polno").limit(3).collect()]
    stored = catch_up.StoredModelPoints(spark, small_dir, str(tmp_path))
    gone = F.col("polno").isin(changed[:1])
    stored.build(extract.where(~gone).withColumn("cur_sa", F.when(F.col("polno") == changed[1], 1).otherwise(F.col("cur_sa")).cast("decimal(18,2)")))
    without = extract.where(F.col("polno") != changed[2])
    assert {r["polno"] for r in stored.catch_up(without).select("polno").distinct().collect()} == set(changed)
    full = model_points.model_points_for(spark, small_dir, None, keep_period=True).where(F.col("polno") != changed[2])
    assert_same_rows(stored.points().select(*full.columns).collect(), full.collect())
    assert stored.catch_up(without.withColumn("extracted_at", F.current_timestamp())).count() == 0
