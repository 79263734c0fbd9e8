"""Column expressions that split texts into words."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# All of ASCII but digits and lower-case letters, and what each becomes in a term's text:
# capitals turn into small letters, the others into blanks.
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none.

    Splitting at a single plain character is several times faster than at a pattern.
    """
    blanks = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        blanks = F.replace(blanks, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(blanks, " "), "")


def terms(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z lower-cased; null has none."""
    plain = F.translate(
        F.coalesce(text, F.lit("")), _CAPITALS + _BREAKS, _CAPITALS.lower() + " " * len(_BREAKS)
    )
    return F.array_remove(F.split(plain, " "), "")
