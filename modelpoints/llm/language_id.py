"""Hierarchical language identification with linear support vector machines.

A first set of classifiers tells language families apart, a second one the languages of a
family. Within each level, one classifier per pair of labels votes. Features are the shares of
hashed runs of two and three bytes of the lower-cased text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from modelpoints.llm import wordhash
from modelpoints.llm.staging import stored

FEATURES = 2048
# About this many labelled texts of each language are used for fitting.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"

FAMILIES = {
    "Germanic": "af da de en is nl no sv",
    "Romance": "ca es fr gl it pt ro",
    "Slavic": "bg cs hr mk pl ru sk sl sr uk",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


def features(texts: list[bytes]) -> np.ndarray:
    """One row of FEATURES shares per lower-cased text; everything but letters is a blank."""
    data = np.frombuffer(b"  " + b"  ".join(texts) + b"  ", np.uint8)
    data = np.where(_LETTER[data], data, 32).astype(np.uint32)
    ends = np.cumsum([len(t) + 2 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    n = len(owner)
    pairs = data[:n] * np.uint32(2654435761) + data[1 : n + 1] * np.uint32(40503)
    threes = pairs * np.uint32(31) + data[2 : n + 2] * np.uint32(2246822519)
    letters = (data[1 : n + 1] != 32) | (data[:n] != 32)
    table = np.zeros(len(texts) * FEATURES)
    for codes in (pairs, threes):
        codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(2246822519)
        places = owner * FEATURES + (codes >> np.uint32(21)).astype(np.int64)
        table += np.bincount(places[letters], minlength=len(table))
    table = table.reshape(len(texts), FEATURES)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def _feature_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in wordhash.slices([t.lower().encode() for t in batch["text"]]):
            labels = batch["label"].to_numpy()[first : first + len(texts)]
            yield pd.DataFrame({"label": labels, "values": list(features(texts))})


class PairwiseVotes:
    """One linear classifier for every two labels; the label with most votes wins."""

    def __init__(self, rows: DataFrame, label: str, labels: list[str]):
        self.labels = labels
        self.pairs = list(combinations(range(len(labels)), 2))
        self.weights = np.zeros((FEATURES, len(self.pairs)))
        self.offsets = np.zeros(len(self.pairs))
        for i, (a, b) in enumerate(self.pairs):
            two = rows.where(F.col(label).isin(labels[a], labels[b])).select(
                array_to_vector("values").alias("features"),
                (F.col(label) == labels[a]).cast("double").alias("label"),
            )
            fitted = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(two)
            self.weights[:, i] = fitted.coefficients.toArray()
            self.offsets[i] = fitted.intercept

    def predict(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's place in ``labels`` and a score from 0 to 1 for each row."""
        chances = 1 / (1 + np.exp(-2 * np.clip(table @ self.weights + self.offsets, -20, 20)))
        votes = np.zeros((len(table), len(self.labels)))
        weakest = np.ones_like(votes)
        for i, (a, b) in enumerate(self.pairs):
            for label, chance in ((a, chances[:, i]), (b, 1 - chances[:, i])):
                votes[:, label] += (chance > 0.5) + 1e-3 * chance
                weakest[:, label] = np.minimum(weakest[:, label], chance)
        best = votes.argmax(axis=1)
        return best, weakest[np.arange(len(table)), best]


class LanguageModel:
    """Classifiers of families, and of the languages within each family."""

    def __init__(self, rows: DataFrame, languages: list[str]):
        by_family: dict[str, list[str]] = {}
        for language in languages:
            by_family.setdefault(FAMILY_OF.get(language, language), []).append(language)
        family = F.create_map(*(F.lit(x) for code in languages for x in (code, FAMILY_OF.get(code, code))))
        rows = rows.withColumn("family", family[F.col("label")])
        self.families = PairwiseVotes(rows, "family", sorted(by_family))
        self.languages = [PairwiseVotes(rows, "label", sorted(by_family[f])) for f in sorted(by_family)]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        table = features(texts)
        family, score = self.families.predict(table)
        found = np.full(len(texts), UNDETERMINED, dtype=object)
        for i, within in enumerate(self.languages):
            rows = np.flatnonzero(family == i)
            if len(rows):
                best, chance = within.predict(table[rows])
                found[rows] = np.array(within.labels, dtype=object)[best]
                score[rows] *= chance
        return found, score


def fit(labelled: DataFrame, text: str, language: str, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a bounded sample: distinct texts are taken by their hashes, about as many per language."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("label")).where(
        "text is not null and label is not null"
    )
    distinct = rows.select("label", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000
    texts = rows.where(chosen).distinct()
    sample = stored(texts.mapInPandas(_feature_rows, "label string, values array<double>"), "language-sample")
    present = sorted(r["label"] for r in sample.select("label").distinct().collect())
    return LanguageModel(sample, present) if present else None


def identify(docs: DataFrame, train: Column, id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Return ``id``, trained, lang_pred and score (0 to 1) for every row.

    The model learns from the rows for which ``train`` holds and that have a text and a
    language. Texts without a letter and nulls are ``und`` with score 0, as is everything
    when there is nothing to learn from. Only the text enters a prediction.
    """
    trained = F.coalesce(train, F.lit(False))
    model = docs.sparkSession.sparkContext.broadcast(fit(docs.where(trained), text, language))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in wordhash.slices([(t or "").lower().encode() for t in batch["text"]]):
                rows = batch.iloc[first : first + len(texts)]
                found = np.full(len(texts), UNDETERMINED, dtype=object)
                score = np.zeros(len(texts))
                letters = np.array([any(map(str.isalpha, t or "")) for t in rows["text"]])
                if model.value is not None and letters.any():
                    some = np.flatnonzero(letters)
                    found[some], score[some] = model.value.predict([texts[i] for i in some])
                yield rows[["id", "trained"]].assign(lang_pred=found, score=score)

    id_type = docs.schema[id].dataType.simpleString()
    return (
        docs.select(F.col(id).alias("id"), trained.alias("trained"), F.col(text).alias("text"))
        .mapInPandas(predict, f"id {id_type}, trained boolean, lang_pred string, score double")
        .withColumnRenamed("id", id)
    )
