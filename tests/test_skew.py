"""The salted join returns exactly the plain left join, also when one key holds most
rows, keys are null and the right side repeats keys."""

from __future__ import annotations

from table_helpers import assert_same_rows
from modelpoints.operators.skew import hot_keys, salted_left_join


def test_salted_join_equals_plain_join(spark):
    left_rows = [(201902, "HOT", i) for i in range(500)]
    left_rows += [(201902, f"P{i % 37}", i) for i in range(300)]
    left_rows += [(201902, None, 1), (201901, "HOT", 2), (201902, "NOPE", 3)]
    left = spark.createDataFrame(left_rows, "period int, polno string, v int")
    right_rows = [(201902, "HOT", "a"), (201902, "HOT", "b"), (201902, "P1", "x"),
                  (201902, "P2", "y"), (201902, "P2", "z"), (201902, None, "n")]
    right = spark.createDataFrame(right_rows, "period int, polno string, tag string")
    keys = ["period", "polno"]
    salted = salted_left_join(left, right, keys, rows_per_task=50)
    plain = left.join(right, keys, "left")
    assert salted.columns == plain.columns
    assert_same_rows(salted.collect(), plain.collect())


def test_every_hot_key_is_split(spark):
    df = spark.createDataFrame([(k,) for k in ["A"] * 120 + ["B"] * 80 + ["C"] * 5], "k string")
    hot = hot_keys(df, ["k"], rows_per_task=50)
    assert sorted(tuple(r) for r in hot.collect()) == [("A", 3), ("B", 2)]
    assert hot_keys(df, ["k"], rows_per_task=1000) is None
