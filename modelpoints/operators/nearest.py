"""Which known keys a missing key was probably meant to be.

Two strings within a few edits of each other become equal when at most that many characters are
left out of each. Joining on such shortened forms finds all near keys without comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _without_one(s: Column) -> Column:
    """``s`` and every form of it that lacks one character."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
        lambda i: F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(s))),
    )
    return F.concat(F.array(s), shorter)


def _shortened(key: Column, edits: int) -> Column:
    """All forms of ``key`` that lack up to ``edits`` characters."""
    forms = F.array(key)
    for _ in range(edits):
        forms = F.array_distinct(F.flatten(F.transform(forms, _without_one)))
    return forms


def nearest_keys(missing: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """Add nearest_key and distance to the rows of ``missing``, both tables with lookup and key.

    The nearest known keys of the same lookup are those with the fewest edits (characters put in,
    left out or changed), at most ``edits`` and at most half the length of the missing key. Equally
    near ones each give a row; a key without any keeps one row with nulls. Repeated known keys count once.
    """
    known = known.where("key is not null").distinct()
    longest = known.agg(F.max(F.length("key"))).first()[0] or 0
    sought = missing.select("lookup", "key").where(F.length("key") <= longest + edits).distinct()
    # A near key shares a form with at least half of the missing key's characters.
    forms = sought.withColumn("form", F.explode(_shortened(F.col("key"), edits))).where(
        2 * F.length("form") >= F.length("key")
    )
    known_forms = known.select("lookup", F.col("key").alias("nearest_key"), F.explode(_shortened(F.col("key"), edits)).alias("form"))
    distance = F.levenshtein("key", "nearest_key")
    pairs = forms.join(known_forms, ["lookup", "form"]).select("lookup", "key", "nearest_key").distinct()
    near = pairs.withColumn("distance", distance).where((F.col("distance") <= edits) & (2 * F.col("distance") <= F.length("key")))
    least = F.min("distance").over(Window.partitionBy("lookup", "key"))
    nearest = near.withColumn("least", least).where("distance = least").drop("least")
    return missing.join(nearest, ["lookup", "key"], "left")
