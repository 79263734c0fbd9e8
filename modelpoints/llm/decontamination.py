"""Benchmark decontamination with a distributed positional inverted index.

The index stores where the words that tell benchmark windows apart stand in the documents.
A window is looked up by its rarest words: their posting lists, shifted by the words' places
in the window, meet where the window may begin. The documents found are then compared word
by word, so the choice of words affects the cost and never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from modelpoints.llm.staging import broadcast_if_small, stored
from modelpoints.llm.text import terms

# Stands behind a document's last word; its position is the number of words.
END = ""
# Words of each window that are indexed and looked up.
INDEXED = 2
# Documents whose matches (some kilobytes each) may be sent to every executor.
BROADCAST_DOCS = 10_000


def benchmark_windows(items: DataFrame, id: str = "item_id", text: str = "text", length: int = 10) -> DataFrame:
    """Distinct windows of ``length`` consecutive words: phrase (digest), words, items.

    A shorter text is one window; one without words has none. Items without an id count as
    contaminating but are not listed.
    """
    words = F.col("words")
    last = F.greatest(F.size(words) - length, F.lit(0))
    return (
        items.select(F.col(id).cast("string").alias("item"), terms(F.col(text)).alias("words"))
        .where(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item", F.slice("words", F.col("start") + 1, length).alias("words"))
        .groupBy(_phrase(words).alias("phrase"))
        .agg(F.first("words").alias("words"), F.collect_set("item").alias("items"))
    )


def _phrase(words: Column) -> Column:
    return F.md5(F.array_join(words, " "))


def distinctive_terms(windows: DataFrame, count: int = INDEXED) -> DataFrame:
    """The ``count`` words of each window that fewest windows use, long ones first.

    Returns phrase, length, place (in the window) and term (a hash of the word).
    """
    places = windows.select(
        "phrase", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")
    )
    used = places.groupBy("word").agg(F.count("*").alias("used"))
    order = F.struct("used", (-F.char_length("word")).alias("shortness"), "place", "word")
    return (
        places.join(used, "word")
        .groupBy("phrase", "length")
        .agg(F.slice(F.sort_array(F.collect_list(order)), 1, count).alias("best"))
        .select("phrase", "length", F.explode("best").alias("best"))
        .select("phrase", "length", "best.place", F.xxhash64("best.word").alias("term"))
    )


def build_index(docs: DataFrame, vocabulary: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (id, key, position, term) of the vocabulary's terms, stored in order of terms.

    ``key`` is a hash of the text, so rows that share an id but not a text stay apart. Every
    document also has a posting of ``END`` behind its last word.
    """
    postings = (
        docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("key"), terms(F.col(text)).alias("terms"))
        .select("id", "key", F.posexplode(F.array_append("terms", END)).alias("position", "word"))
        .select("id", "key", "position", F.xxhash64("word").alias("term"))
        .join(broadcast_if_small(vocabulary), "term", "left_semi")
    )
    return stored(postings.sortWithinPartitions("term"), "postings")


def rarest_terms(places: DataFrame, index: DataFrame) -> DataFrame:
    """Each window's two terms with the shortest posting lists, the shortest first.

    Returns phrase, length, term, place, next_term and next_place; a window of one word has no
    next term, and one with a term that stands nowhere is left out.
    """
    lengths = index.groupBy("term").agg(F.count("*").alias("postings"))
    order = F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "place", "term")
    first, second = F.get("terms", F.lit(0)), F.get("terms", F.lit(1))
    return (
        places.join(lengths, "term", "left")
        .groupBy("phrase", "length")
        .agg(F.sort_array(F.collect_list(order)).alias("terms"))
        .where(first["postings"] > 0)
        .select(
            "phrase", "length", first["term"].alias("term"), first["place"].alias("place"),
            second["term"].alias("next_term"), second["place"].alias("next_place"),
        )
    )


def intersect(index: DataFrame, rarest: DataFrame, slack: int = 0) -> DataFrame:
    """Where the posting lists of a window's rarest terms meet: id, key, phrase, length, start.

    With ``slack`` 0 the terms stand exactly as far apart as in the window, so only phrases
    remain. A larger one gives proximity matches: the distance may differ by that many words.
    """
    starts = (
        index.join(broadcast_if_small(rarest), "term")
        .withColumn("start", F.col("position") - F.col("place"))
        .select("id", "key", "phrase", "length", "start", "next_term", (F.col("start") + F.col("next_place")).alias("next"))
    )
    # Positions are compared within cells of the slack's width, so the join has equal keys.
    cell = F.floor(F.col("next") / (slack + 1))
    cells = F.array(cell) if slack == 0 else F.array(cell - 1, cell, cell + 1)
    others = index.select(
        F.col("id").alias("_id"), F.col("key").alias("_key"), F.col("term").alias("_term"),
        F.col("position").alias("_position"), F.floor(F.col("position") / (slack + 1)).alias("_cell"),
    )
    both = starts.select("*", F.explode(cells).alias("cell")).join(
        others,
        F.col("id").eqNullSafe(F.col("_id"))
        & (F.col("key") == F.col("_key"))
        & (F.col("next_term") == F.col("_term"))
        & (F.col("cell") == F.col("_cell"))
        & (F.abs(F.col("next") - F.col("_position")) <= slack),
        "left_semi",
    )
    found = ["id", "key", "phrase", "length", "start"]
    return both.select(found).union(starts.where("next_term is null").select(found)).distinct()


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 10,
) -> DataFrame:
    """Return ``id``, key, n_words, n_hit and items for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window; ``items`` lists
    the ids of the items with such windows, sorted as strings. A null text has no words.
    Repeated rows each get their result; without documents or items nothing is hit.
    """
    windows = stored(benchmark_windows(items, item_id, item_text, length), "windows")
    places = stored(distinctive_terms(windows), "window-terms")
    end = docs.sparkSession.range(1).select(F.xxhash64(F.lit(END)))
    index = build_index(docs, stored(places.select("term").union(end).distinct(), "vocabulary"), id, text)
    candidates = intersect(index, stored(rarest_terms(places, index), "rarest"))
    of_doc = stored(
        candidates.where("start >= 0")
        .join(broadcast_if_small(windows.select("phrase", "items")), "phrase")
        .groupBy("id", "key")
        .agg(F.collect_list(F.struct("start", "length", "phrase", "items")).alias("found")),
        "candidates",
    )
    texts = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_key"), F.col(text).alias("_text"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))

    def occurring(words: Column) -> Column:
        return F.filter(
            "found", lambda c: _phrase(F.slice(words, c["start"] + 1, c["length"])) == c["phrase"]
        )

    covered = F.transform("hits", lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1))
    hits = (
        texts.join(broadcast_if_small(of_doc, BROADCAST_DOCS), same)
        # Passing the words through an array splits each text once, not once per candidate.
        .select("id", "key", F.flatten(F.transform(F.array(terms(F.col("_text"))), occurring)).alias("hits"))
        .select(
            "id",
            "key",
            F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.col("hits.items")))).alias("items"),
        )
        .dropDuplicates(["id", "key"])
    )
    ends = index.where(F.col("term") == F.xxhash64(F.lit(END))).select(
        F.col("id").alias("_id"), F.col("key").alias("_key"), F.col("position").cast("long").alias("n_words")
    )
    return ends.join(hits, same, "left").select(
        F.col("_id").alias(id),
        F.col("_key").alias("key"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    hit = stored(
        contamination(docs, items, id, text, **columns)
        .where("n_hit > 0")
        .select(F.col(id).alias("_id"), F.col("key").alias("_key"))
        .distinct(),
        "contaminated",
    )
    # Packed rows cannot clash with the names used here.
    rows = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_doc"), F.xxhash64(text).alias("_text"))
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    return rows.join(broadcast_if_small(hit), same, "left_anti").select("_row.*")
