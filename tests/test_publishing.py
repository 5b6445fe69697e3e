"""Jobs that publish at the same time don't disturb each other, nor readers of earlier versions."""

from __future__ import annotations
from decimal import Decimal
from tillroll.operators.pricing import with_revenue
from tillroll.operators.quality import null_profile, pii_exposure, source_counts


def test_fractional_quantities_count_in_full(spark):
    df = spark.createDataFrame([(10.0, 2.5, 0.0), (100.0, 1.0, 1500.0), (None, 1.0, 0.0)], "price double, quantity double, discount double")
    assert [r.revenue for r in with_revenue(df).collect()] == [Decimal("25.00"), Decimal("-149900.00"), None]


def test_audits_show_empty_feeds_and_joined_digit_runs(spark):
    tagged = spark.createDataFrame([("a", "x"), ("a", None)], "source string, city string")
    counts = {r.source: (r.row_count, r.column_count) for r in source_counts(tagged, {"a": 3, "b": 4}, 5).collect()}
    assert counts == {"a": (2, 3), "b": (0, 4), "combined": (2, 5)}
    profile = {r.source: (r.row_count, r.null_count) for r in null_profile(tagged, ["a", "b"]).collect()}
    assert profile == {"a": (2, 1), "b": (0, 0)}
    # Made-up values: a number joined to letters, and a digest with a long run of digits.
    shown = spark.createDataFrame([("abc9876543210", "0123456789" + "a" * 54)], "note string, email_masked string")
    assert {r.column_name: r.rows_with_phone for r in pii_exposure(shown).collect()} == {"note": 1, "email_masked": 0}
