"""Column expressions that measure a text; words lie between white space.

White space is the space and the characters 0x09-0x0D. All are built-in
functions, so they run inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def word_characters(text: Column) -> Column:
    """Code points in words; 0 for null."""
    return F.coalesce(_without(text, " \t\n\x0b\x0c\r"), F.lit(0)).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that mark-up and junk are full of; 0 for null."""
    return F.coalesce(F.length(text) - _without(text, SYMBOLS), F.lit(0)).cast("long")
