"""Preference data: one prompt and two masked completions for each pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROLE_OPEN, ROLE_CLOSE, TURN_END = "<|", "|>\n", "\n"
TRAINED_ROLE = "assistant"


def _turns(side: DataFrame, pair: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation with its turns in order; repeated turns stay, nulls are empty."""
    entry = F.struct(
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    return side.groupBy(F.col(pair).alias("_pair")).agg(F.sort_array(F.collect_list(entry)).alias("turns"))


def _rendered(turns: Column) -> Column:
    """Each turn as its role's header and its text, which is what a model reads."""
    return F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(ROLE_OPEN), t["role"], F.lit(ROLE_CLOSE)).alias("head"),
            F.concat(t["text"], F.lit(TURN_END)).alias("body"),
            (t["role"] == TRAINED_ROLE).alias("trained"),
        ),
    )


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"])), "")


def _mask(turns: Column) -> Column:
    """Spans (start, end; in characters of the completion) that a loss should count."""
    spans = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.char_length(t["head"]) + F.char_length(t["body"])).alias("at"),
            F.when(
                t["trained"],
                F.array_append(
                    done["spans"],
                    F.struct(
                        (done["at"] + F.char_length(t["head"])).alias("start"),
                        (done["at"] + F.char_length(t["head"]) + F.char_length(t["body"])).alias("end"),
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
    )
    return spans["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    pair: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Pair two tables of turns by ``pair`` and render what both have in common only once.

    Returns ``pair``, prompt_turns, prompt (the longest common prefix of turns, equal in role
    and text), chosen, rejected (the turns after it), and chosen_mask, rejected_mask (spans of
    the assistant's words). A conversation that only one side has meets an empty one. Null
    roles and texts are empty, turns without a number come first, and rows without a pair
    form one conversation. A conversation is one training example, so its turns meet in one row.
    """
    both = (
        _turns(chosen, pair, turn, role, text).withColumnRenamed("turns", "a")
        .join(
            _turns(rejected, pair, turn, role, text).select(F.col("_pair").alias("_other"), F.col("turns").alias("b")),
            F.col("_pair").eqNullSafe(F.col("_other")),
            "full",
        )
        .select(
            F.coalesce("_pair", "_other").alias(pair),
            _rendered(F.coalesce("a", F.array())).alias("a"),
            _rendered(F.coalesce("b", F.array())).alias("b"),
        )
    )
    equal = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y))
    prefix = F.coalesce(F.nullif(F.array_position(equal, False), F.lit(0)) - 1, F.size("a").cast("long"))
    found = both.withColumn("prompt_turns", prefix.cast("int"))

    def after(side: str) -> Column:
        return F.slice(side, F.col("prompt_turns") + 1, F.size(side))

    return found.select(
        pair,
        "prompt_turns",
        _text(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        after("a").alias("a"),
        after("b").alias("b"),
    ).select(
        pair,
        "prompt_turns",
        "prompt",
        _text(F.col("a")).alias("chosen"),
        _text(F.col("b")).alias("rejected"),
        _mask(F.col("a")).alias("chosen_mask"),
        _mask(F.col("b")).alias("rejected_mask"),
    )
