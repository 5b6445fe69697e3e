"""Lenient, exact parsing of numbers that arrive as text.

Spreadsheet exports turn numeric cells into text such as ``3``, ``3.0`` or
`` 3``. These expressions read such text without ever truncating a fraction
and return NULL, never an error, for text that is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_whitespace

# A plain decimal number: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A decimal number whose fraction, if any, is all zeros.
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def is_number_text(c: Column) -> Column:
    """True when the text, ignoring surrounding white space, is a decimal number."""
    return strip_whitespace(c).rlike(NUMBER_PATTERN)


def is_fractional_text(c: Column) -> Column:
    """True when the text is a decimal number with a non-zero fraction, such as ``2.5``."""
    s = strip_whitespace(c)
    return s.rlike(NUMBER_PATTERN) & ~s.rlike(WHOLE_PATTERN)


def parse_whole_number(c: Column) -> Column:
    """Text to bigint: whole numbers only (``'3.0'`` gives 3); anything else gives NULL."""
    s = strip_whitespace(c)
    # The pattern admits only zeros after the point, so the decimal cast is exact.
    return F.when(s.rlike(WHOLE_PATTERN), s.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_number_text(c: Column) -> Column:
    """Text to double for a decimal number; anything else gives NULL."""
    s = strip_whitespace(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
