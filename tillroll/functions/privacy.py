"""Pseudonymisation of contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import MASKED_NONE


def mask_contact(c: Column, sentinel: str = MASKED_NONE) -> Column:
    """SHA-256 hex of the trimmed, lower-cased value; missing values give ``sentinel``.

    NULL, a value that is empty after trimming spaces, and ``not provided`` in any
    case count as missing. Equal contacts that differ only in case or surrounding
    spaces get equal digests. The digest is unsalted, so it is a pseudonym: it
    joins records of one customer, but short values such as phone numbers can be
    recovered by enumeration.
    """
    normalised = F.lower(F.trim(c))
    missing = c.isNull() | (normalised == "") | (normalised == "not provided")
    return F.when(missing, F.lit(sentinel)).otherwise(F.sha2(normalised, 256))


def digest_bytes(c: Column) -> Column:
    """A digest as 32 bytes instead of 64 letters, for moving many of them; other texts as their own bytes."""
    return F.coalesce(F.unhex(F.when(F.length(c) == 64, c)), c.cast("binary"))


def digest_text(c: Column) -> Column:
    """The text that :func:`digest_bytes` was made from."""
    return F.when(F.length(c) == 32, F.lower(F.hex(c))).otherwise(c.cast("string"))


#: A phone number that a spreadsheet turned into a float, such as 9.87654321E9.
FLOAT_PHONE = r"^([0-9])(?:\.([0-9]{0,9}))?[eE]9$"


def phone_digits(c: Column) -> Column:
    """The last ten digits of a phone number, however it is written; NULL if it has fewer.

    ``+91 98765-43210`` and ``9.87654321E9`` both give ``9876543210``. Only the
    digits 0 to 9 count.
    """
    text = F.trim(c)
    written_out = F.rpad(F.concat(F.regexp_extract(text, FLOAT_PHONE, 1), F.regexp_extract(text, FLOAT_PHONE, 2)), 10, "0")
    digits = F.regexp_replace(F.when(text.rlike(FLOAT_PHONE), written_out).otherwise(text), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))
