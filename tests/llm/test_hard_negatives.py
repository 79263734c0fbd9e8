"""Hard negatives against brute force on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from modelpoints.llm import hard_negatives


def _brute_force(rows, is_anchor):
    """Score every anchor with every row."""
    used = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            used[vec_id] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for anchor, (label, vector) in used.items():
        if not is_anchor(anchor):
            continue
        scores = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, other == label)
            for i, (other, v) in used.items() if i != anchor and len(v) == len(vector)
        )
        for positive, positive_id, _ in [s for s in scores if s[2]][:5]:
            inside = [(s, i) for s, i, same in scores if not same and 80 * -positive <= 100 * -s <= 100 * -positive]
            for rank, (score, i) in enumerate(inside[:5], 1):
                found.add((anchor, positive_id, rank, i, -positive, -score))
    return found


def _made_up_rows(n, seed):
    """Clustered vectors with coarse components, so that scores tie, and broken rows."""
    rng = random.Random(seed)
    centres = [[rng.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(6)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = rng.choice(centres)
        rows.append((i, [c + rng.choice([0.0, 0.0, 0.125]) for c in centre], rng.randint(0, 3)))
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [0.5, 0.25]]
    rows += [(n + i, vector, 1) for i, vector in enumerate(odd * 2)]
    return rows + [(n + 20, centres[0], None)]


def test_equal_to_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", 64)
    rows = _made_up_rows(700, 4)
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:50]], "vec_id long, embedding array<float>, label int, id string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 7 == 0)
    got = [tuple(r) for r in found.collect()]
    expected = _brute_force(rows, lambda i: i % 7 == 0)
    assert len(got) == len(set(got)) and set(got) == expected
    assert len(expected) > 500
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 7 == 0).collect() == []


def test_search_leaves_rows_out_of_reach_unscored():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16)) * 1000
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(400, 16)))
    ids, labels = np.arange(400), np.zeros(400, np.int64)
    block = hard_negatives.Block(
        ids[::10], labels[::10], vectors[::10], True, 3, [[(-np.inf, np.inf)]] * 40,
        hard_negatives.spanning_tree(vectors[::10]),
    )

    class Counting(np.ndarray):
        scored = 0

        def __matmul__(self, other):
            Counting.scored += len(self)
            return np.asarray(self) @ np.asarray(other)

    slices = [np.arange(k, 400, 8) for k in range(8)]
    best = hard_negatives.search(block, ((ids[s], labels[s], vectors[s].view(Counting)) for s in slices))
    for anchor, found in zip(ids[::10], best):
        scores = vectors @ vectors[anchor]
        expected = [i for i in np.lexsort((ids, -scores)) if i != anchor][:3]
        assert found.ids.tolist() == expected
    assert Counting.scored < 400 * 40 / 2
