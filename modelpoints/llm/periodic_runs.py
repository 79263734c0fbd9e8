"""Stretches of text that repeat with a fixed period, and texts without their repetitions.

A run is a longest stretch of words in which words one period apart are equal. Every run that
holds its period three times contains, under one of two opposite orders of the words, a series
of equal sequences that are the longest Lyndon words at their places. The first phase of
a suffix sorter, which groups suffixes by exactly these sequences, finds such series directly;
comparing outwards from a series gives the whole run.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# A run has at least this many words, and its period at least this many times.
LEAST_WORDS = 24
LEAST_COPIES = 3

_FACTORS = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_series(ranks: list[int]) -> list[tuple[int, int, int]]:
    """(start, period, copies) of every series of two or more equal longest Lyndon words.

    Places start in groups by the rank of their word. The highest group is final: its places
    have their longest Lyndon word. Each is then joined to the place left of it, which moves
    up within that place's group, the higher the more copies follow it. Every place is joined
    once, so the time is in proportion to the length.
    """
    n_groups = max(ranks) + 1
    members: list[list[int]] = [[] for _ in range(n_groups)]
    for place, rank in enumerate(ranks, 1):
        members[rank].append(place)
    size = [len(m) for m in members]
    group = [-1, *ranks]
    below = list(range(-1, n_groups - 1))
    above = [*range(1, n_groups), -1]
    left = list(range(-1, len(ranks) + 1))
    right = list(range(1, len(ranks) + 3))
    found = []
    top = n_groups - 1
    while top >= 0:
        final, top = top, below[top]
        if top >= 0:
            above[top] = -1
        joined: dict[int, list[int]] = {}
        length = 0
        for place in members[final]:
            if group[place] != final:
                continue
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if before in joined:
                joined[before][1] += 1
            else:
                joined[before] = [place, 1]
                length = after - place
        members[final] = []
        moves: dict[tuple[int, int], list[int]] = {}
        for before, (place, copies) in joined.items():
            if copies > 1:
                found.append((place - 1, length, copies))
            if before:
                moves.setdefault((copies, group[before]), []).append(before)
        for copies, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[copies, old]
            if len(moved) == size[old]:
                continue
            new = len(members)
            members.append(moved)
            size.append(len(moved))
            size[old] -= len(moved)
            for place in moved:
                group[place] = new
            higher = above[old]
            above[old] = new
            below.append(old)
            above.append(higher)
            if higher < 0:
                top = new
            else:
                below[higher] = new
    return found


def runs_within(words: list[int], least: int = LEAST_WORDS) -> set[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``words``, given as numbers from 0."""
    highest = max(words, default=0)
    found = set()
    for ranks in (words, [highest - w for w in words]) if words else ():
        for start, period, copies in lyndon_series(ranks):
            needed = max(least, LEAST_COPIES * period)
            # A series is extended by less than a period on either side.
            if (copies + 2) * period < needed:
                continue
            end = start + copies * period
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= needed:
                found.add((start, end - start, period))
    return found


def repeated_stretches(words: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches in which every word lies in a repeated window of words."""
    n_windows = len(words) - window + 1
    hashes = np.zeros(n_windows, np.uint64)
    for k in range(window):
        hashes += words[k : k + n_windows] * _FACTORS[k % 256]
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return
    repeated = np.zeros(n_windows, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 2, np.int64)
    covered[np.flatnonzero(repeated) + 1] = 1
    inside = np.cumsum(covered)
    inside[window:] -= inside[:-window].copy()
    edges = np.flatnonzero(np.diff((inside > 0).astype(np.int8), append=0))
    yield from zip(edges[0::2].tolist(), edges[1::2].tolist())


def text_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, in order of start and period.

    Every word of a run lies in a window of ``least`` / 3 words that comes again within the
    run, so only stretches of repeated windows are searched.
    """
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)
    ids = np.array([numbers[word] for word in words], np.uint64)
    found = []
    for start, end in repeated_stretches(ids, max(least // LEAST_COPIES, 1)):
        if end - start >= least:
            _, ranks = np.unique(ids[start:end], return_inverse=True)
            found += [(start + at, length, period) for at, length, period in runs_within(ranks.tolist(), least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return list(itertools.compress(words, np.cumsum(change[:-1]) == 0))


def _searched(least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                found = text_runs(words, least)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(without_repetitions(words, found)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                ["id", "runs", "collapsed"],
            )

    return search


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Return ``id``, runs and collapsed for every row of ``docs``.

    ``runs`` lists each run's start (word number from 0), length and smallest period in words,
    by start and period; a run has at least ``least`` words and three periods. ``collapsed``
    is the text's words, joined by single blanks, without those that a run repeats. Words lie
    between ASCII white space. A null or empty text has no runs and collapses to an empty one;
    repeated rows each give a row. A task holds one batch of texts and the words of one text.
    """
    id_type = docs.schema[id].dataType.simpleString()
    return (
        docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
        .mapInArrow(
            _searched(least),
            f"id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
        )
        .withColumnRenamed("id", id)
    )
