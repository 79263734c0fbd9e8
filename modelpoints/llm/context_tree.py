"""Language-model scoring by context-tree weighting over bytes.

Each byte is eight binary decisions. For every decision, a tree of contexts (the last 0, 1, 2
... bytes) holds Krichevsky-Trofimov estimates, and the mixture over all depths is weighted
by how well each node codes the training texts. Every context of the training texts is a node,
so the model grows with the corpus. It stays a distributed table: the parts of the tree below
each two latest bytes are worked out apart, and each chunk of texts gets back the predictions that
it asked for. Runs of bytes travel as packed arrays, one for each chunk and part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from modelpoints.llm import wordhash
from modelpoints.llm.staging import stored

DEPTH = 5
# The tree is divided by contexts of this many bytes; what lies above them fits on one machine.
TOP = 2
# Texts are scored in chunks of up to 2 ** CHUNK_BITS rows, which share their predictions.
CHUNK_BITS = 13
# From this many rows on, a part's eight decisions are worked out one after the other.
LARGE_PART = 50_000
# Words with at least this share of all are sent to the tasks; rarer ones are joined.
WORD_SHARE = 1e-6
SMOOTHING = 0.1
# Surrounds texts; no UTF-8 text has this byte.
BOUNDARY = b"\xff"
WORD, TEXT = 1, 2


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The run of DEPTH + 1 bytes that ends at each byte and end of all texts, and each text's first."""
    data = np.frombuffer(b"".join(BOUNDARY * DEPTH + t + BOUNDARY for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1]) + np.repeat(np.arange(1, len(texts) + 1) * DEPTH, sizes)
    runs = np.zeros(len(places), np.int64)
    for back in range(DEPTH, -1, -1):
        runs = (runs << 8) | data[places - back]
    return runs, ends - sizes


def _packed_runs(chunk: int, keys: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """(chunk, latest, rest, n): the runs of a chunk by the two latest bytes of their contexts.

    ``rest`` holds the other four bytes of each run, ``n`` how often training texts have it, both as
    arrays of 32-bit numbers.
    """
    latest = (keys >> 8) & ((1 << 8 * TOP) - 1)
    order = np.argsort(latest, kind="stable")
    keys, n, latest = keys[order], n[order].astype(np.uint32), latest[order]
    rest = (keys >> 8 * (TOP + 1) << 8 | keys & 255).astype(np.uint32)
    edges = np.flatnonzero(np.diff(latest, prepend=-1, append=-1))
    parts = [slice(*edge) for edge in zip(edges[:-1], edges[1:])]
    return pd.DataFrame(
        {
            "chunk": chunk,
            "latest": latest[edges[:-1]],
            "rest": [rest[part].tobytes() for part in parts],
            "n": [n[part].tobytes() for part in parts],
        }
    )


def _unpacked(arrays: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(arrays), dtype)


def _keys(latest: np.ndarray | int, rest: np.ndarray) -> np.ndarray:
    """Whole runs from the two parts that ``_packed_runs`` makes."""
    rest = rest.astype(np.int64)
    return rest >> 8 << 8 * (TOP + 1) | latest << 8 | rest & 255


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(chunk, trained, text) -> each chunk's packed runs; a chunk in two batches has two lists."""
    for batch in batches:
        for chunk, rows in batch.groupby("chunk"):
            found = []
            for trained, some in rows.groupby("trained"):
                for _, texts in wordhash.slices([(t or "").encode() for t in some["text"]]):
                    keys, n = np.unique(_runs(texts)[0], return_counts=True)
                    found.append((keys, n * int(trained)))
            keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            yield _packed_runs(chunk, keys, np.bincount(at, np.concatenate([n for _, n in found])))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """text -> (kind, key, n): word hashes and the number of texts."""
    for batch in batches:
        for _, texts in wordhash.slices([(t or "").encode() for t in batch["text"]]):
            hashes, _ = wordhash.words(texts, wordhash.WHITE_SPACE)
            keys, n = np.unique(hashes.view(np.int64), return_counts=True)
            yield pd.DataFrame({"kind": WORD, "key": keys, "n": n})
            yield pd.DataFrame({"kind": [TEXT], "key": [0], "n": [len(texts)]})


def _lgamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, led back to x."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the KT probability of a sequence with these counts."""
    return _lgamma(zeros + 0.5) + _lgamma(ones + 0.5) - _lgamma(zeros + ones + 1.0) - math.log(math.pi)


@dataclass
class Level:
    """The decisions in all contexts of one length.

    A code is the context and, in its last byte, the bits of the next byte decided so far
    behind a 1. ``stop`` is the weight of a node's own estimate against the longer contexts.
    """

    codes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray | float = 1.0

    def above(self, depth: int) -> tuple[Level, np.ndarray]:
        """The level of contexts of ``depth`` bytes, one less than here, and each node's place in it."""
        codes, place = np.unique(self.codes & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        zeros, ones, below = (np.bincount(place, x, len(codes)) for x in (self.zeros, self.ones, self.weighted))
        own = _log_kt(zeros, ones) - math.log(2)
        weighted = np.logaddexp(own, below - math.log(2))
        return Level(codes, zeros, ones, weighted, np.exp(own - weighted)), place

    def pass_down(self, mixed: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add the own estimates to the mixture so far; ``reach`` is the weight left for longer contexts."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        return mixed + reach * self.stop * one, reach * (1 - self.stop)


def _parts(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[Level, np.ndarray]]]]:
    """For some decisions at a time: the bit and node of each run, and the levels from DEPTH up to TOP."""
    every = np.arange(8)
    for bits in [every] if len(keys) < LARGE_PART else every[:, None]:
        byte = keys & 255
        decided = (256 + byte) >> (8 - bits[:, None])
        is_one = ((byte >> (7 - bits[:, None])) & 1).ravel()
        codes, at = np.unique((keys & ~np.int64(255) | decided).ravel(), return_inverse=True)
        seen = np.tile(n, len(bits)).astype(float)
        ones = np.bincount(at, seen * is_one, len(codes))
        zeros = np.bincount(at, seen * (1 - is_one), len(codes))
        levels = [(Level(codes, zeros, ones, _log_kt(zeros, ones)), at)]
        for depth in range(DEPTH - 1, TOP - 1, -1):
            levels.append(levels[-1][0].above(depth))
        yield is_one, at, levels


def part_roots(runs: pd.DataFrame) -> pd.DataFrame:
    """The nodes at depth TOP over counted ``runs`` (key, n) that have all runs of their contexts."""
    roots = [levels[-1][0] for _, _, levels in _parts(runs["key"].to_numpy(), runs["n"].to_numpy())]
    return pd.concat(
        pd.DataFrame({"code": r.codes, "zeros": r.zeros, "ones": r.ones, "weighted": r.weighted}) for r in roots
    )


def top_mixture(roots: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node at depth TOP: its code, the mixture of all shorter contexts and the weight left."""
    roots = roots.sort_values("code")
    levels = [(Level(*(roots[c].to_numpy() for c in ("code", "zeros", "ones", "weighted"))), None)]
    for depth in range(TOP - 1, -1, -1):
        levels.append(levels[-1][0].above(depth))
    mixed, reach = np.zeros(len(levels[-1][0].codes)), np.ones(len(levels[-1][0].codes))
    for level, place in levels[:0:-1]:
        mixed, reach = (x[place] for x in level.pass_down(mixed, reach))
    return levels[0][0].codes, mixed, reach


def predictions(runs: pd.DataFrame, top: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pd.DataFrame:
    """(key, log10) for ``runs`` as in ``part_roots``: the chance of each run's last byte after the others."""
    keys = runs["key"].to_numpy()
    log10 = np.zeros(len(keys))
    for is_one, at, levels in _parts(keys, runs["n"].to_numpy()):
        here = np.searchsorted(top[0], levels[-1][0].codes)
        mixed, reach = top[1][here], top[2][here]
        for level, place in levels[:0:-1]:
            mixed, reach = (x[place] for x in level.pass_down(mixed, reach))
        chance = levels[0][0].pass_down(mixed, reach)[0][at]
        log10 += np.log10(np.where(is_one == 1, chance, 1 - chance)).reshape(-1, len(keys)).sum(axis=0)
    return pd.DataFrame({"key": keys, "log10": log10})


def _merged(part: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The distinct runs (key, n) of all chunks in a part, and the place of each packed run in them."""
    rest, at = np.unique(_unpacked(part["rest"], np.uint32), return_inverse=True)
    n = np.bincount(at, _unpacked(part["n"], np.uint32), len(rest))
    return pd.DataFrame({"key": _keys(int(part["latest"].iat[0]), rest), "n": n}), at


def _predicted(runs: DataFrame) -> DataFrame:
    """(chunk, latest, rest, log10) for the stored packed ``runs``; log10 is an array of 32-bit floats."""
    parts = runs.groupBy("latest")
    roots = parts.applyInPandas(
        lambda part: part_roots(_merged(part)[0]), "code long, zeros double, ones double, weighted double"
    )
    # At most 255 decisions for each two bytes reach the driver, whatever the corpus' size.
    top = runs.sparkSession.sparkContext.broadcast(top_mixture(roots.toArrow().to_pandas()))

    def predict(part: pd.DataFrame) -> pd.DataFrame:
        distinct, at = _merged(part)
        log10 = predictions(distinct, top.value)["log10"].to_numpy(np.float32)[at]
        ends = np.cumsum(part["rest"].map(len) // 4)
        return part[["chunk", "latest", "rest"]].assign(log10=[a.tobytes() for a in np.split(log10, ends[:-1])])

    return parts.applyInPandas(predict, "chunk long, latest long, rest binary, log10 binary")


def score_texts(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows for which ``train`` holds.

    Returns ``id``, trained, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by smoothed word frequencies), n_bytes and
    score (log10 probability by context-tree weighting; divided by n_bytes and multiplied by
    -3.32 it is the code length in bits per byte). A null text is an empty one. Words are
    compared by 64-bit hashes. Without training rows every byte and word is equally likely.
    """
    spark = docs.sparkSession
    trained = F.coalesce(train, F.lit(False))
    rows = stored(
        docs.select(F.col(id).alias("id"), trained.alias("trained"), F.col(text).alias("text")).withColumn(
            "chunk", F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS)
        ),
        "chunks",
        compression="zstd",
    )
    packed = "chunk long, latest long, rest binary, n binary"
    runs = stored(rows.select("chunk", "trained", "text").mapInPandas(_count_runs, packed), "runs", compression="zstd")
    counts = stored(
        rows.where("trained").select("text")
        .mapInPandas(_count_words, "kind int, key long, n long")
        .groupBy("kind", "key")
        .agg(F.sum("n").alias("n")),
        "corpus-counts",
    )
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("keys")).collect()}
    texts = totals[TEXT]["n"] if TEXT in totals else 0
    n_words, n_distinct = (totals[WORD]["n"], totals[WORD]["keys"]) if WORD in totals else (0, 0)
    all_tokens, distinct = n_words + texts, n_distinct + (texts > 0)
    words = counts.where(F.col("kind") == WORD)
    frequent = F.col("n") >= WORD_SHARE * max(all_tokens, 1)
    table = words.where(frequent).select("key", "n").orderBy("key").toArrow()
    frequent_words = spark.sparkContext.broadcast((table["key"].to_numpy(), table["n"].to_numpy()))
    unknown = math.log10(SMOOTHING)
    of_end = math.log10(texts + SMOOTHING)
    norm = math.log10(all_tokens + SMOOTHING * (distinct + 1))

    def score(batch: pd.DataFrame, predicted: pd.DataFrame) -> pd.DataFrame:
        keys, n = frequent_words.value
        log_n = np.r_[np.log10(n + SMOOTHING), 0.0]
        latest = np.repeat(predicted["latest"].to_numpy(), predicted["rest"].map(len) // 4)
        known = _keys(latest, _unpacked(predicted["rest"], np.uint32))
        order = np.argsort(known)
        known, log10 = known[order], _unpacked(predicted["log10"], np.float32)[order].astype(float)
        scored = []
        for first, texts_ in wordhash.slices([(t or "").encode() for t in batch["text"]]):
            hashes, per_text = wordhash.words(texts_, wordhash.WHITE_SPACE)
            hashes = hashes.view(np.int64)
            at = np.searchsorted(keys, hashes)
            common = np.r_[keys, 0][at] == hashes
            common &= at < len(keys)
            owner = np.repeat(np.arange(len(texts_)), per_text)
            sums = np.bincount(owner, np.where(common, log_n[at], 0.0), len(texts_))
            rare, rare_of = hashes[~common], np.bincount(owner[~common], minlength=len(texts_))
            runs_, firsts = _runs(texts_)
            scored.append(
                batch.iloc[first : first + len(texts_)][["id", "trained"]].assign(
                    n_tokens=per_text + 1,
                    n_common=np.bincount(owner[common], minlength=len(texts_)),
                    common_score=sums,
                    rare=np.split(rare, np.cumsum(rare_of)[:-1]),
                    n_bytes=[len(t) for t in texts_],
                    score=np.add.reduceat(log10[np.searchsorted(known, runs_)], firsts),
                )
            )
        return pd.concat(scored)

    schema = (
        f"id {docs.schema[id].dataType.simpleString()}, trained boolean, n_tokens long, n_common long,"
        " common_score double, rare array<long>, n_bytes long, score double"
    )
    scored = stored(
        rows.groupBy("chunk").cogroup(_predicted(runs).groupBy("chunk")).applyInPandas(score, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "scored",
    )
    seen = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.where(~frequent).select("key", "n"), "key")
        .groupBy("row")
        .agg(F.count("*").alias("n_seen"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("seen_score"))
    )
    n_seen = F.coalesce("n_seen", F.lit(0))
    base = (
        F.col("common_score")
        + F.coalesce("seen_score", F.lit(0.0))
        + (F.size("rare") - n_seen) * unknown
        + of_end
        - F.col("n_tokens") * norm
    )
    return scored.join(seen, "row", "left").select(
        F.col("id").alias(id),
        "trained",
        "n_tokens",
        (F.col("n_common") + n_seen + int(texts > 0)).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "n_bytes",
        "score",
    )
