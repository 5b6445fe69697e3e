"""Expressions against plain-Python statements of the same rules, on generated inputs.

Each example is a whole list of values checked in one Spark job, so a few
examples cover many values.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import exact_ratio, line_revenue
from tillroll.functions.numbers import parse_whole_number
from tillroll.functions.text import title_case

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def title_case_plain(s: str | None) -> str | None:
    if s is None:
        return None
    words = s.strip(" ").lower().split(" ")
    return " ".join(w[:1].upper() + w[1:] for w in words)


def whole_number_plain(s: str | None) -> int | None:
    if s is None:
        return None
    t = s.strip(" \t\n\r\f")
    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    value = int(Decimal(t))
    return value if -(2**63) <= value < 2**63 else None


text = st.text(alphabet=st.sampled_from(list("abcXYZ é'-\t0123.")), max_size=12)
number_text = st.one_of(
    st.integers(-10**6, 10**6).map(str),
    st.integers(-999, 999).map(lambda n: f"{n}.0"),
    st.decimals(-1000, 1000, places=2, allow_nan=False).map(str),
    st.sampled_from(["", " ", "two", "N/A", "1 pc", "\t7 ", "+3", "-0", ".5", "5.", "1e3", "99999999999999999999"]),
)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), text), min_size=1, max_size=40))
def test_title_case_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(title_case(F.col("v"))).collect()]
    assert got == [title_case_plain(v) for v in values]
    again = [r[0] for r in df.select(title_case(title_case(F.col("v")))).collect()]
    assert again == got


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), number_text), min_size=1, max_size=40))
def test_whole_number_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("v"))).collect()]
    assert got == [whole_number_plain(v) for v in values]


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.decimals(0, 100000, places=3, allow_nan=False),
            st.integers(1, 50),
            st.sampled_from([Decimal("0"), Decimal("0.05"), Decimal("0.1"), Decimal("0.15"), Decimal("0.333333"), Decimal("1"), Decimal("1.5")]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_revenue_matches_plain_decimals(spark, rows):
    df = spark.createDataFrame([(float(p), q, float(d)) for p, q, d in rows], "price double, quantity bigint, discount double")
    got = [r[0] for r in df.select(line_revenue(F.col("price"), F.col("quantity"), F.col("discount"))).collect()]
    expected = [
        (Decimal(repr(float(p))).quantize(Decimal("0.0001"), ROUND_HALF_UP) * (1 - d) * q).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for p, q, d in rows
    ]
    assert got == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=40))
def test_exact_ratio_matches_plain_integers(spark, rows):
    money = [Decimal(c) / 100 for c, _ in rows]
    df = spark.createDataFrame([(m, n) for m, (_, n) in zip(money, rows)], "m decimal(18,2), n bigint")
    got = [r[0] for r in df.select(exact_ratio(F.col("m"), F.col("n"))).collect()]
    expected = [_half_away(m, n) for m, (_, n) in zip(money, rows)]
    assert got == expected


def _half_away(m: Decimal, n: int) -> Decimal:
    """m / n to the cent, ties away from zero, in exact integer arithmetic."""
    cents = int(m * 100)
    q, r = divmod(abs(cents), n)
    if 2 * r >= n:
        q += 1
    return (Decimal(q if cents >= 0 else -q) / 100).quantize(Decimal("0.01"))
