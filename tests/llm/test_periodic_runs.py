"""Periodic runs against brute force on small made-up texts."""

from __future__ import annotations

import random

from modelpoints.llm import periodic_runs


def _brute_force(words, least):
    """Every stretch that no neighbour extends, by trying each period."""
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 3 * period):
                found.setdefault((start, end - start), period)
            start = max(end - period, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _made_up_words(rng):
    """Random words of a small vocabulary with repeated parts."""
    words = [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        part = [rng.choice([b"a", b"b", b"d"]) for _ in range(rng.randint(1, 7))]
        words[at:at] = (part * 6)[: rng.randint(1, 6 * len(part))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    n_runs = 0
    for _ in range(4000):
        words, least = _made_up_words(rng), rng.choice([3, 6, 9, 24])
        expected = _brute_force(words, least)
        assert periodic_runs.text_runs(words, least) == expected
        n_runs += len(expected)
    assert n_runs > 4000


def test_series_are_equal_longest_lyndon_words():
    rng = random.Random(2)
    for _ in range(500):
        ranks = [rng.randint(0, 2) for _ in range(rng.randint(1, 20))]
        lyndon = []
        for i in range(len(ranks)):
            ends = range(i + 1, len(ranks) + 1)
            lyndon.append(max(e - i for e in ends if all(ranks[i:e] < ranks[k:e] for k in range(i + 1, e))))
        for start, period, copies in periodic_runs.lyndon_series(ranks):
            assert copies > 1
            for k in range(copies):
                at = start + k * period
                assert lyndon[at] == period
                assert ranks[at : at + period] == ranks[start : start + period]


def test_rows(spark):
    rows = [
        (1, "go on " * 20 + "then stop", "x"), (2, None, "x"), (3, "", "x"), (4, "one\ttwo\nthree", "x"),
        (4, "one\ttwo\nthree", "x"), (None, "word " * 30, "x"), (6, " ".join(map(str, range(50_000))), "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    assert [tuple(r) for r in by_id[1]["runs"]] == [(0, 40, 2)]
    assert by_id[1]["collapsed"] == "go on then stop"
    assert (by_id[2]["runs"], by_id[2]["collapsed"]) == ([], "")
    assert by_id[3]["collapsed"] == ""
    assert by_id[4]["collapsed"] == "one two three"
    assert by_id[None]["collapsed"] == "word"
    assert by_id[6]["runs"] == []
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
