"""Near-duplicate detection with order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it occurred
before. A sketch holds, for several hash functions, the two smallest shingles in the order
in which the text has them, so texts agree in it when they are close in edit distance.
Texts that share an entry of their sketches are aligned. Where an entry has too many texts for
that, each is aligned with the most central ones. What this leaves in different classes is compared
wherever two texts share one of their rarest shingles, which all similar texts do: first with one
text of the largest class there, then with all others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from modelpoints.llm import wordhash
from modelpoints.llm.components import connected_components
from modelpoints.llm.staging import likely_among, stored
from modelpoints.llm.token_files import word_encoder

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 14
# Up to this many texts with the same sketch entry are compared with each other.
SMALL_BUCKET = 24
# In larger ones each text is compared with this many of the most central texts.
LEADERS = 3
# Rows that a Python task works on together.
PIECE_ROWS = 250
# Bytes of text that are hashed at once: a worker holds some 50 times as much, and larger slices are slower.
SLICE_BYTES = 300_000
# Rows that Spark sends to a Python task at once. Texts are long: its usual 10,000 pairs take tens of MB on both sides.
BATCH_ROWS = 1000

_rng = np.random.default_rng(11)
_PLACES = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SEEDS = _rng.integers(1, 2**63, (SKETCHES, 2), dtype=np.uint64) | np.uint64(1)
_MOST = np.uint64(2**64 - 1)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Labelled shingle hashes of all texts in order, and the number of shingles of each.

    Words are runs of letters and digits. A text of one to four words is one shingle.
    """
    words, counts = wordhash.words(texts, wordhash.NOT_ALPHANUMERIC)
    # Shorter texts are filled up with zeros, so that each has one shingle.
    short = np.where((counts > 0) & (counts < SHINGLE), SHINGLE - counts, 0)
    ends = np.cumsum(counts)
    words = np.insert(words, np.repeat(ends, short), np.uint64(0))
    counts = counts + short
    total = max(len(words) - SHINGLE + 1, 0)
    found = np.zeros(total, np.uint64)
    for k in range(SHINGLE):
        found += words[k : k + total] * _PLACES[k]
    owner = np.repeat(np.arange(len(counts)), counts)
    found, owner = mixed_inside(found, owner, total)
    # Equal shingles of one text are neighbours after sorting; later ones get a label.
    keys = found ^ wordhash.mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    fresh = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
    label = np.arange(len(ranked)) - np.repeat(fresh, np.diff(np.r_[fresh, len(ranked)]))
    again = label > 0
    places = order[again]
    found[places] = wordhash.mix(found[places] + label[again].astype(np.uint64) * _PLACES[0])
    return found, np.bincount(owner, minlength=len(counts))


def mixed_inside(found: np.ndarray, owner: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles whose first and last word belong to one text."""
    inside = owner[:total] == owner[SHINGLE - 1 :][:total]
    return wordhash.mix(found[inside]), owner[:total][inside]


def sketch(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row per text with shingles and one column per hash function."""
    counts = counts[counts > 0]
    firsts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.empty((len(counts), SKETCHES), np.uint64)
    for i, (seed, factor) in enumerate(_SEEDS):
        values = (found ^ seed) * factor
        values ^= values >> np.uint64(29)
        places = []
        for _ in range(2):
            at = np.flatnonzero(values == np.repeat(np.minimum.reduceat(values, firsts), counts))
            place = np.empty(len(counts), np.int64)
            place[owner[at]] = at
            places.append(place)
            values[place] = _MOST
        places[1] = np.where(counts > 1, places[1], places[0])
        before, after = np.minimum(*places), np.maximum(*places)
        out[:, i] = wordhash.mix(found[before] * factor + wordhash.mix(found[after] ^ seed))
    return out


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that only a few texts at a time are held in several forms.

    Spark uses Python workers again: the token encoder of an earlier job would stay beside the texts.
    """
    word_encoder.cache_clear()
    for batch in batches:
        for first in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(first, PIECE_ROWS)


def _encoded(texts: pa.Array) -> list[bytes]:
    return [text.encode() for text in texts.to_pylist()]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """One list for each of ``counts``, which say how many of the hashes it has."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), values.view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, text) -> (node, size, keys) for texts with a word."""
    for batch in _pieces(batches):
        for first, texts in wordhash.slices(_encoded(batch["text"]), SLICE_BYTES):
            found, counts = shingles(texts)
            some = counts > 0
            if some.any():
                keys = sketch(found, counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["node"].slice(first, len(texts)).filter(pa.array(some)),
                        pa.array(counts[some], pa.int64()),
                        _lists(keys.ravel(), np.full(len(keys), SKETCHES)),
                    ],
                    ["node", "size", "keys"],
                )


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of shingles that an alignment of two labelled sequences keeps, or 0 below ``least``.

    The alignment is the longest common subsequence within the band that a similarity of
    ``least`` allows. Labels make shingles unique, so it is a longest increasing run.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(in_a - in_b) <= total - 2 * needed
    in_a, in_b = in_a[inside], in_b[inside]
    if len(in_a) < needed:
        return 0.0
    ordered = in_b[np.argsort(in_a)]
    kept = len(ordered)
    if (np.diff(ordered) < 0).any():
        tails: list[int] = []
        for place in ordered.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        kept = len(tails)
    return kept / (total - kept) if kept >= needed else 0.0


def _aligned(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            texts_a, texts_b = (_encoded(batch[c]) for c in ("text_a", "text_b"))
            for first, pairs in wordhash.slices([a + b for a, b in zip(texts_a, texts_b)], SLICE_BYTES):
                rows = slice(first, first + len(pairs))
                found, counts = shingles(texts_a[rows] + texts_b[rows])
                parts = np.split(found, np.cumsum(counts)[:-1])
                alike = [
                    aligned_similarity(a, b, least) > 0 for a, b in zip(parts, parts[len(pairs) :])
                ]
                yield batch.select(["a", "b"]).slice(first, len(pairs)).filter(pa.array(alike, pa.bool_()))

    return compare


def _small_pairs(buckets: DataFrame) -> DataFrame:
    """All pairs of each small bucket."""
    members = F.col("members")
    pairs = F.flatten(
        F.transform(
            members,
            lambda m, i: F.transform(F.slice(members, i + 2, SMALL_BUCKET), lambda o: F.struct(m.alias("a"), o.alias("b"))),
        )
    )
    return (
        buckets.where(F.col("count") <= SMALL_BUCKET)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("node", "size"))).alias("members"))
        .select(F.explode(pairs).alias("p"))
        .select("p.a", "p.b")
    )


def _with_counts(buckets: DataFrame) -> DataFrame:
    counts = buckets.groupBy("key").agg(F.count("*").alias("count")).where("count > 1")
    return buckets.join(counts, "key")


def _leader_pairs(large: DataFrame, central: DataFrame) -> DataFrame:
    """Every member of a large bucket with each of its most central ones."""
    text = F.struct("node", "size")
    ranked = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("shared"), "node"))
    leaders = large.join(central, "node").withColumn("place", ranked).where(F.col("place") <= LEADERS)
    return large.select("key", text.alias("a")).join(leaders.select("key", text.alias("b")), "key").select("a", "b")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of different texts once, the smaller digest first."""
    return (
        pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def candidate_pairs(buckets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of texts that share a sketch entry and may be similar by their lengths.

    Small buckets give all their pairs; in a large one, every text meets the most central text.
    """
    central = buckets.groupBy("node").agg(F.sum("count").alias("shared"))
    pairs = _small_pairs(buckets).union(_leader_pairs(buckets.where(F.col("count") > SMALL_BUCKET), central))
    sizes = F.least("a.size", "b.size") >= similarity * F.greatest("a.size", "b.size")
    return _ordered(pairs.where(sizes).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(number, text) -> (number, shingles)."""
    for batch in _pieces(batches):
        for first, texts in wordhash.slices(_encoded(batch["text"]), SLICE_BYTES):
            found, counts = shingles(texts)
            numbers = batch["number"].slice(first, len(texts))
            yield pa.RecordBatch.from_arrays([numbers, _lists(found, counts)], ["number", "shingles"])


def rare_shingles(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(number, size, left, shingle): the rarest shingles of each text, enough to meet all similar ones.

    Take the shingles of every text from the rarest to the most frequent: at the first one that
    two similar texts share, both must have enough shingles ``left`` to reach the similarity. In
    a family of texts that share most of their words, the common shingles come too late for
    that, so only texts that share something rarer meet.
    """
    postings = stored(
        texts.mapInArrow(_shingle_lists, "number long, shingles array<long>").select(
            "number", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
        ),
        "shingles",
    )
    # Shingles of a single text come first in its order and can be left out.
    counts = postings.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    n_shared = F.size("shared")
    useful = F.greatest(n_shared - F.ceil(similarity * F.col("size") - 1e-6) + 1, F.lit(0)).cast("int")
    return stored(
        postings.join(counts, "shingle")
        .groupBy("number", "size")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
        .select("number", "size", n_shared.alias("n"), F.posexplode(F.slice("shared", F.lit(1), useful)).alias("place", "s"))
        .select("number", "size", (F.col("n") - F.col("place")).alias("left"), F.col("s.shingle").alias("shingle")),
        "rare-shingles",
    )


def _with_largest_class(entries: DataFrame) -> DataFrame:
    """Entries outside the largest class of their shingle, with that class and its text that has
    most shingles left."""
    largest = (
        entries.groupBy("shingle", "root")
        .agg(F.count("*").alias("n"), F.max(F.struct("left", "size", "node")).alias("best"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "root", "best")).alias("largest"), F.count("*").alias("classes"))
        .where("classes > 1")
    )
    return entries.join(largest, "shingle").where("root <> largest.root")


def pairs_with_largest_class(entries: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of each text outside a shingle's largest class with one text inside it.

    Their number grows with the texts, not with their pairs, and most texts that belong to a
    large class already join it here.
    """
    return _ordered(_with_largest_class(entries).select(F.col("node").alias("a"), F.col("largest.best.node").alias("b")))


def pairs_between_classes(entries: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of all texts with different roots that may be similar; none is missing.

    ``entries`` are the ``rare_shingles`` of texts with their node and root. Of two texts from different
    classes, one is outside the shingle's largest class.
    """
    needed = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    pairs = _with_largest_class(entries).alias("a").join(
        entries.alias("b"),
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.root") != F.col("b.root"))
        & (F.least("a.left", "b.left") >= needed),
    )
    return _ordered(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose texts are similar when aligned."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    # Spark would move a semi-join below the filter, and so shuffle all texts.
    needed = stored(
        likely_among(texts, "node", nodes)
        .join(nodes.distinct(), "node")
        .groupBy("node")
        .agg(F.first("text").alias("text")),
        "texts",
    )
    both = (
        pairs.join(needed.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(needed.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return both.mapInArrow(_aligned(similarity), "a string, b string")


@contextmanager
def _short_batches(spark: SparkSession) -> Iterator[None]:
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def text_classes(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Return (node, root) for the digest of every text that has near-duplicates."""
    texts = docs.select(F.md5(text).alias("node"), F.col(text).alias("text")).where("node is not null")
    sketches = texts.mapInArrow(_sketches, "node string, size long, keys array<long>")
    entries = stored(sketches.select("node", "size", F.explode("keys").alias("key")).distinct(), "entries")
    buckets = stored(_with_counts(entries), "buckets")
    pairs = stored(candidate_pairs(buckets, similarity), "pairs")
    roots = connected_components(_similar(pairs, texts, similarity))
    crowded = buckets.where(F.col("count") > SMALL_BUCKET).select("node").distinct()
    if crowded.isEmpty():
        return roots
    crowded = stored(crowded.withColumn("number", F.monotonically_increasing_id()), "crowded")
    crowded_texts = likely_among(texts, "node", crowded).join(crowded, "node").select("number", "text").dropDuplicates(["number"])
    entries = rare_shingles(crowded_texts, similarity)
    for between in (pairs_with_largest_class, pairs_between_classes):
        members = crowded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        placed = stored(entries.join(members, "number"), "classed-shingles")
        more = stored(between(placed, similarity), "pairs")
        if not more.isEmpty():
            links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
            roots = connected_components(links.union(_similar(more, texts, similarity)))
    return roots


def duplicate_classes(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Return ``id``, key, class_id, class_size and first for every row of ``docs``.

    Equal texts and texts linked by near-duplicates form a class, named by its smallest id.
    ``first`` marks the rows that stand for it: those with the smallest id, and among these
    the smallest ``key`` (the text's digest). Rows repeated in full all have it. A null text
    is a class of its own; texts without a word are only equal to exact copies.
    """
    with _short_batches(docs.sparkSession):
        roots = text_classes(docs, text, similarity)
    rows = docs.select(F.col(id).alias("id"), F.md5(text).alias("key"))
    by_text = rows.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("rows"))
    placed = stored(
        by_text.join(roots.select(F.col("node").alias("key"), "root"), "key", "left")
        .withColumn("root", F.coalesce("root", "key")),
        "text-classes",
    )
    # Only classes of several texts need a second look-up.
    classes = placed.groupBy("root").agg(
        F.min("id").alias("class_id"),
        F.sum("rows").alias("class_size"),
        F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"),
    )
    of_text = placed.join(classes, "root").select(
        "key", "class_id", "class_size", F.col("first.key").alias("_first_key"), F.col("first.id").alias("_first_id")
    )
    is_first = (F.col("key") == F.col("_first_key")) & F.col("id").eqNullSafe(F.col("_first_id"))
    return rows.join(of_text, "key", "left").select(
        F.col("id").alias(id),
        "key",
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(is_first, F.lit(True)).alias("first"),
    )


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each near-duplicate class; rows with a null text all stay."""
    firsts = stored(
        duplicate_classes(docs, id, text, similarity)
        .where(F.col("first") & F.col("key").isNotNull())
        .groupBy(F.col(id).alias("_id"), F.col("key").alias("_key"))
        .agg(F.count("*").alias("_rows")),
        "firsts",
    )
    keyed = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_doc"), F.md5(text).alias("_text"))
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    kept = keyed.join(firsts.where("_rows = 1"), same).select("_row.*").union(keyed.where("_text is null").select("_row.*"))
    repeated = firsts.where("_rows > 1")
    if repeated.isEmpty():
        return kept
    return kept.union(keyed.join(repeated, same).dropDuplicates(["_doc", "_text"]).select("_row.*"))
