"""Lenient date parsing that never fails on bad input.

Feeds spell dates in several layouts and sometimes hold a stringified
``java.util.GregorianCalendar``. Every expression here yields NULL instead of an
error for text it cannot read, whatever the session's ANSI setting, and each
layout is guarded by a pattern so a text is accepted only if its whole shape
matches (two-digit day and month, four-digit year, the layout's separator).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import DATE_FORMATS

CALENDAR_LABEL = "calendar"
UNPARSED_LABEL = "unparsed"

_TOKEN_PATTERNS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def layout_pattern(fmt: str) -> str:
    """Anchored regular expression for the shape of a date layout such as ``MM-dd-yyyy``."""
    parts = re.split(r"(yyyy|MM|dd)", fmt)
    body = "".join(_TOKEN_PATTERNS.get(p, re.escape(p)) for p in parts if p)
    return f"^{body}$"


def _parse_with(c: Column, fmt: str) -> Column:
    # A month or day that no date can have is turned away before parsing, where each failure is costly.
    possible = c.rlike(layout_pattern(fmt))
    for part, last in (("MM", "12"), ("dd", "31")):
        if part in fmt:
            possible = possible & c.substr(fmt.index(part) + 1, 2).between("01", last)
    return F.when(possible, F.try_to_date(c, fmt))


def parse_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first layout in ``formats`` that reads the whole text as a real date, else NULL."""
    return F.coalesce(*[_parse_with(c, fmt) for fmt in formats])


def _calendar_field(c: Column, name: str) -> Column:
    # The value of the first field with exactly this name: the word boundary keeps
    # WEEK_OF_YEAR= from matching YEAR= and DAY_OF_MONTH= from matching MONTH=. It is
    # checked after the name, since a pattern that starts with plain text is found much faster.
    raw = F.regexp_extract(c, rf"{name}=(?<=\b{name}=)([^,\]]*)", 1)
    return raw.try_cast("int")


def parse_calendar_dump(c: Column) -> Column:
    """Date held in a stringified Java calendar, from its YEAR, MONTH and DAY_OF_MONTH fields.

    MONTH is zero-based. A missing or non-integer field, a number out of range, or
    a date that does not exist, gives NULL.
    """
    year = _calendar_field(c, "YEAR")
    month = _calendar_field(c, "MONTH")
    day = _calendar_field(c, "DAY_OF_MONTH")
    zero = F.lit(0)
    possible = year.between(1, 9999) & month.between(0, 11) & day.between(1, 31)
    return F.when(possible, F.try_make_timestamp_ntz(year, month + 1, day, zero, zero, zero).cast("date"))


def resolve_date_column(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The layouts first, then the calendar dump, else NULL."""
    return F.coalesce(parse_date(c, formats), parse_calendar_dump(c))


def resolve_date_by_landing(c: Column, loaded_at: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Like :func:`resolve_date_column`, but an ambiguous text is read by when its row landed.

    No sale lands before it happens, and most land soon after. Of two possible
    dates the later one that is not after the landing day wins; if both are
    after it, or the landing time is missing, the first layout does.
    """
    readings = F.array_compact(F.array(*[_parse_with(c, fmt) for fmt in formats]))
    possible = F.array_max(F.filter(readings, lambda d: d <= F.to_date(loaded_at)))
    return F.coalesce(possible, F.get(readings, F.lit(0)), parse_calendar_dump(c))


def date_layout(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Label of the layout a text is read with: a format, ``calendar`` or ``unparsed``."""
    label = F.when(parse_calendar_dump(c).isNotNull(), F.lit(CALENDAR_LABEL)).otherwise(F.lit(UNPARSED_LABEL))
    for fmt in reversed(formats):
        label = F.when(_parse_with(c, fmt).isNotNull(), F.lit(fmt)).otherwise(label)
    return label
