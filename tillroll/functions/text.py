"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word.

    Every other character is lower-cased, so ``UPI`` becomes ``Upi`` and
    ``new-delhi`` becomes ``New-delhi``. Only U+0020 separates words.
    """
    return F.initcap(F.trim(c))


# Characters treated as surrounding white space: space, tab, line feed, carriage return, form feed.
WHITESPACE = " \t\n\r\f"


def strip_whitespace(c: Column) -> Column:
    """Remove all leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITESPACE))
