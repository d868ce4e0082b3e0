"""Column expressions for free text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(f"[^{WHITE_SPACE}]")


def count_matching_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Count how many of ``substrings`` occur in the text, each at most once."""
    return sum(
        (text.contains(substring).cast("int") for substring in substrings), F.lit(0)
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Null yields an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+"), "")
