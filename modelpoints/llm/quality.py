"""Quality rules: a table of thresholds compiled into one projection of text ratios.

A rule bounds one measure of a text. ``measures`` adds the counts, ``with_verdict`` compiles
the rules into a single boolean expression over them. Everything is a built-in Spark
expression evaluated row by row, so the filter needs no shuffle and no Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from modelpoints.llm.text import words

SYMBOLS = r"[#*$%&|<>]"

# Low bits that hold a window's position: texts of up to 67 million words.
POSITION_BITS = 2**26 - 1
HASH_BITS = 2**63 - 1 - POSITION_BITS

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as be by for from have in is it not of on that the this to was with "
    "au dans de des du elle en est et il la le les ne pas par pour que qui sur un une "
    "auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "al como con del el las los más no o para por se su una y"
).split()

_STOP_FORMS = STOP_WORDS + [word.capitalize() for word in STOP_WORDS]


@dataclass(frozen=True)
class Rule:
    """A text is rejected if ``measure`` is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# What every kept text must meet: enough words, and not mostly repeated three-word windows.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_ratio", most=0.5))

# Words of a usual length, few symbols, some function words, few repeated lines.
RULES = (
    Rule("mean_word_chars", least=2, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.06),
    Rule("dup_line_ratio", most=0.3),
)


def ratios() -> dict[str, Column]:
    """The measures that rules may name, from the counts that ``measures`` adds."""
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "repeat_ratio": F.col("n_repeat_words") / per_word,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text; a null text counts as an empty one.

    n_words, word_chars (code points in words), n_symbols, n_stop_words, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier line) and n_repeat_words (words in a
    three-word window that the text has twice or more). Columns of these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(value, F.lit(SYMBOLS)).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(_STOP_FORMS))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": _windows("_words"),
        }
    )
    # Sorted by hash, equal windows are neighbours; few texts have more than a handful.
    pairs = (
        counted.withColumn("_sorted", F.sort_array(F.transform("_windows", _packed)))
        .withColumn("_close", _close_neighbours("_sorted"))
        .withColumn("_starts", _repeated_windows("_close", "_sorted", "_windows"))
    )
    return pairs.withColumn(
        "n_repeat_words", F.size(F.array_distinct(_covered("_starts"))).cast("long")
    ).drop("_words", "_lines", "_windows", "_sorted", "_close", "_starts")


def _windows(column: str) -> Column:
    """Hashes of all windows of three consecutive words, in text order."""
    every = F.transform(
        column,
        lambda w, i: F.xxhash64(w, F.get(F.col(column), i + 1), F.get(F.col(column), i + 2)),
    )
    return F.slice(every, 1, F.greatest(F.size(column) - 2, F.lit(0)))


def _packed(window: Column, i: Column) -> Column:
    """Leading bits of a window's hash and its position, in one positive number."""
    return window.bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(i.cast("long"))


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(POSITION_BITS)).cast("int")


def _close_neighbours(ordered: str) -> Column:
    """Places in the sorted list whose next entry may have the same window."""
    packed = F.col(ordered)
    places = F.slice(F.sequence(F.lit(0), F.size(packed)), 1, F.greatest(F.size(packed) - 1, F.lit(0)))
    return F.filter(places, lambda i: F.get(packed, i + 1) - F.get(packed, i) <= POSITION_BITS)


def _repeated_windows(places: str, ordered: str, windows: str) -> Column:
    """Positions of the windows that the text has twice or more, compared by their full hashes."""
    packed, hashes = F.col(ordered), F.col(windows)

    def positions(i: Column) -> Column:
        first, second = _position(F.get(packed, i)), _position(F.get(packed, i + 1))
        return F.when(F.get(hashes, first) == F.get(hashes, second), F.array(first, second))

    return F.flatten(F.array_compact(F.transform(places, positions)))


def _covered(starts: str) -> Column:
    """Positions of all words in the windows that begin at ``starts``, repeats included."""
    return F.concat(
        starts, F.transform(starts, lambda at: at + 1), F.transform(starts, lambda at: at + 2)
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression that holds if every rule does."""
    known = ratios()
    bounds = [known[r.measure] >= r.least for r in rules if r.least is not None]
    bounds += [known[r.measure] <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def with_verdict(
    docs: DataFrame,
    text: str = "text",
    base_rules: tuple[Rule, ...] = BASE_RULES,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept`` (both rule sets are met).

    Repeated rows each get their verdict; an empty table gives an empty result.
    """
    return measures(docs, text).withColumns(
        {"base_failed": ~passes(base_rules), "kept": passes(base_rules) & passes(rules)}
    )


def accepted(docs: DataFrame, text: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` that meet all rules, with their own columns only."""
    judged = with_verdict(
        docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text", **rules
    )
    # Spark would push a plain filter below the projections and measure every text again for
    # each mention of the verdict; it doesn't push one below a generator.
    return judged.select("_row", F.explode(F.array("kept")).alias("kept")).where("kept").select("_row.*")
