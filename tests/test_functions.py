"""Column expressions and single operators on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import date_layout, parse_calendar_dump, parse_date
from tillroll.functions.money import exact_ratio, line_revenue, percent_change
from tillroll.functions.numbers import parse_whole_number
from tillroll.functions.privacy import mask_contact
from tillroll.functions.text import title_case
from tillroll.operators.cleaning import (
    HeaderCollisionError,
    conform_schema,
    drop_exact_duplicates,
    fill_missing,
    keep_positive,
    map_values,
    normalize_column_names,
    normalize_name,
    standardize_text,
    union_sources,
)
from tillroll.operators.dates import with_date_parts
from tillroll.operators.privacy import mask_pii
from tillroll.config import CATEGORY_MAPPING, FEED_SCHEMA


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_normalize_name_cases():
    assert normalize_name(" Product ID ") == "product_id"
    assert normalize_name("Sales-Channel") == "sales_channel"
    assert normalize_name("Price (INR)") == "price_inr"
    assert normalize_name("A - B") == "a___b"
    assert normalize_name(normalize_name("A - B")) == "a___b"


def test_normalize_column_names_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Product ID` int, `product-id` int")
    with pytest.raises(HeaderCollisionError, match="Product ID"):
        normalize_column_names(df)


def test_whole_number_text(spark):
    df = one_column(spark, ["2", "2.0", " 3", "3.00", "2.5", "abc", "", None, "1 pc", "-4", "N/A", "\t5\t"])
    got = [r[0] for r in df.select(parse_whole_number(F.col("v"))).collect()]
    assert got == [2, 2, 3, 3, None, None, None, None, None, -4, None, 5]


def test_conform_schema_types_and_nan(spark):
    raw = spark.createDataFrame(
        [("T1", 7, " 3", float("nan"), 0.1, "x"), ("T2", 8, "2.5", -1.0, float("nan"), "y")],
        "transaction_id string, product_id bigint, quantity string, price double, discount double, extra string",
    )
    out = conform_schema(raw, FEED_SCHEMA)
    assert out.columns == ["transaction_id", "product_id", "quantity", "price", "discount", "extra"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [("T1", 7, 3, None, 0.1, "x"), ("T2", 8, None, -1.0, None, "y")]
    assert dict(out.dtypes)["quantity"] == "bigint"


def test_title_case_only_spaces_break_words(spark):
    values = ["UPI", "new-delhi", "o'neil", "smart TV", "4k tv", " cash ", "\tPune", "a b c", None]
    got = [r[0] for r in one_column(spark, values).select(title_case(F.col("v"))).collect()]
    assert got == ["Upi", "New-delhi", "O'neil", "Smart Tv", "4k Tv", "Cash", "\tpune", "A b C", None]


def test_standardize_text_idempotent_and_excludes(spark):
    df = spark.createDataFrame([("tx-1", "  mixED case ", "A@X.com ")], "transaction_id string, city string, email string")
    once = standardize_text(df, exclude=("transaction_id", "email"))
    twice = standardize_text(once, exclude=("transaction_id", "email"))
    assert once.collect() == twice.collect()
    assert tuple(once.first()) == ("tx-1", "Mixed Case", "A@X.com ")


def test_map_category_values_exact_match(spark):
    df = one_column(spark, ["Elec", "Furn", "Home", "elec", "Clot", "Kitch", "Toy", "Unknown", None]).toDF("category")
    got = [r[0] for r in map_values(df, "category", CATEGORY_MAPPING).collect()]
    assert got == ["Electronics", "Furniture", "Home Appliances", "elec", "Clot", "Kitch", "Toy", "Unknown", None]


def test_parse_dates_layouts(spark):
    values = ["03-04-2024", "25-03-2024", "2024-04-15", "04/05/2024", "13/05/2024",
              "3-4-2024", "03-04-24", "02-30-2024", " 2024-03-04", "2024-03-04 00:00:00", "", "n/a", "12024-03-04"]
    got = [r[0] for r in one_column(spark, values).select(parse_date(F.col("v"))).collect()]
    assert got[:5] == [dt.date(2024, 3, 4), dt.date(2024, 3, 25), dt.date(2024, 4, 15), dt.date(2024, 4, 5), dt.date(2024, 5, 13)]
    assert got[5:] == [None] * 8


def test_parse_calendar_dump(spark):
    cal = "java.util.GregorianCalendar[ERA=?,YEAR=2024,MONTH=0,WEEK_OF_YEAR=?,WEEK_OF_MONTH=?,DAY_OF_MONTH=15,DAY_OF_YEAR=?]"
    values = [
        cal,
        "YEAR=2024,MONTH=1,DAY_OF_MONTH=29",
        "YEAR=2023,MONTH=1,DAY_OF_MONTH=29",
        "YEAR=2024,MONTH=12,DAY_OF_MONTH=1",
        "2024-03-04",
        "WEEK_OF_YEAR=3,YEAR=2023,DAY_OF_MONTH=2,MONTH=4",
        "YEAR=?,MONTH=1,DAY_OF_MONTH=2",
    ]
    got = [r[0] for r in one_column(spark, values).select(parse_calendar_dump(F.col("v"))).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 2, 29), None, None, None, dt.date(2023, 5, 2), None]


def test_date_layout_labels(spark):
    values = ["03-04-2024", "25-03-2024", "2024-04-15", "04/05/2024", "13/05/2024", "YEAR=2024,MONTH=0,DAY_OF_MONTH=1", "TBD", None]
    got = [r[0] for r in one_column(spark, values).select(date_layout(F.col("v"))).collect()]
    assert got == ["MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "calendar", "unparsed", "unparsed"]


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 1),), (None,)], "transaction_date date")
    rows = [tuple(r)[1:] for r in with_date_parts(df).collect()]
    assert rows == [(2024, 9, "September", 3, "Sunday"), (None, None, None, None, None)]


def test_mask_contact_digests(spark):
    values = ["a@example.com", " A@Example.com ", "9876543210", None, "", " ", "Not Provided", "NOT PROVIDED "]
    got = [r[0] for r in one_column(spark, values).select(mask_contact(F.col("v"))).collect()]
    email = "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    phone = "7619ee8cea49187f309616e30ecf54be072259b43760f1f550a644945d5572f2"
    assert got == [email, email, phone] + ["MASKED_NONE"] * 5


def test_mask_pii_drops_raw_columns(spark):
    df = spark.createDataFrame([("x@y.z", "123", 1)], "email string, phone string, n int")
    out = mask_pii(df)
    assert out.columns == ["n", "email_masked", "phone_masked"]


def test_line_revenue_examples(spark):
    df = spark.createDataFrame(
        [(100.0, 2, 0.1), (1.005, 1, 0.0), (40.0, 3, 0.25), (100.0, 1, 1.5), (40.0, 1, 1.0), (None, 1, 0.0), (10.0, 1, None)],
        "price double, quantity bigint, discount double",
    )
    got = [r[0] for r in df.select(line_revenue(F.col("price"), F.col("quantity"), F.col("discount"))).collect()]
    assert got == [Decimal("180.00"), Decimal("1.01"), Decimal("90.00"), Decimal("-50.00"), Decimal("0.00"), None, None]
    undiscounted = [r[0] for r in df.select(line_revenue(F.col("price"), F.col("quantity"))).collect()]
    assert undiscounted[:3] == [Decimal("200.00"), Decimal("1.01"), Decimal("120.00")]


def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("941.01"), 9), (Decimal("1.00"), 0), (Decimal("0.05"), 10)],
        "m decimal(18,2), n bigint",
    )
    got = [r[0] for r in df.select(exact_ratio(F.col("m"), F.col("n"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("104.56"), None, Decimal("0.01")]


def test_percent_change(spark):
    df = spark.createDataFrame(
        [(Decimal("130.00"), Decimal("610.00")), (Decimal("100.00"), Decimal("130.00")), (Decimal("5.00"), Decimal("0.00")), (Decimal("5.00"), None)],
        "c decimal(18,2), p decimal(18,2)",
    )
    got = [r[0] for r in df.select(percent_change(F.col("c"), F.col("p"))).collect()]
    assert got == [Decimal("-78.69"), Decimal("-23.08"), None, None]


def test_fill_missing_keeps_blanks(spark):
    df = spark.createDataFrame([(None, ""), (" ", None)], "city string, category string")
    rows = [tuple(r) for r in fill_missing(df, ["city", "category", "absent"], "Unknown").collect()]
    assert rows == [("Unknown", ""), (" ", "Unknown")]


def test_keep_positive_rejects_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,), (float("nan"),)], "quantity double")
    assert [r[0] for r in keep_positive(df).collect()] == [1.0]


def test_union_and_dedup(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "k int, v string")
    b = spark.createDataFrame([("x", 1), (None, None)], "v string, k int")
    u = union_sources(a, b)
    assert u.count() == 5
    d = drop_exact_duplicates(u)
    assert sorted(d.collect(), key=str) == sorted(drop_exact_duplicates(d).collect(), key=str)
    assert d.count() == 2
    with pytest.raises(Exception):
        union_sources(a, spark.createDataFrame([(1,)], "k int")).collect()


def test_discount_as_amount(spark):
    df = spark.createDataFrame([(100.0, 2, 10.0), (1.005, 1, 0.0)], "price double, quantity bigint, discount double")
    got = [r[0] for r in df.select(line_revenue(F.col("price"), F.col("quantity"), F.col("discount"), kind="amount")).collect()]
    assert got == [Decimal("180.00"), Decimal("1.01")]
    with pytest.raises(ValueError):
        line_revenue(F.col("price"), F.col("quantity"), F.col("discount"), kind="percent")


def test_enrich_can_carry_dimension_names(spark):
    from tillroll.operators.pricing import enrich

    facts = spark.createDataFrame([("T1", 1), ("T2", 9), ("T3", None)], "transaction_id string, product_id bigint")
    dim = spark.createDataFrame([(1, "Laptop", "Electronics", 100.0)], "product_id bigint, product_name string, category string, price double")
    out = enrich(facts, dim, columns=["product_name", "category"])
    assert out.columns == ["product_id", "transaction_id", "product_name", "category"]
    rows = sorted((r.transaction_id, r.product_name) for r in out.collect())
    assert rows == [("T1", "Laptop"), ("T2", None), ("T3", None)]
    # Without the size check the optimizer chooses the join; the rows are the same.
    assert sorted(map(tuple, enrich(facts, dim, columns=["category"], broadcast_max_rows=None).collect()), key=str) == sorted(
        map(tuple, enrich(facts, dim, columns=["category"]).collect()), key=str
    )


def test_rank_ties_and_top_n_tie_break(spark):
    from tillroll.operators.reports import rank_by, top_n

    df = spark.createDataFrame(
        [("b", Decimal("5.00")), ("a", Decimal("5.00")), (None, Decimal("5.00")), ("c", Decimal("3.00")), ("d", Decimal("1.00"))],
        "product_name string, total_revenue decimal(18,2)",
    )
    ranks = {r.product_name: r.revenue_rank for r in rank_by(df).collect()}
    assert ranks == {"a": 1, "b": 1, None: 1, "c": 4, "d": 5}
    top = [(r.position, r.product_name) for r in top_n(df, "product_name", 4).collect()]
    assert top == [(1, "a"), (2, "b"), (3, None), (4, "c")]


def test_share_is_null_when_the_total_is_zero(spark):
    from tillroll.operators.reports import with_share

    zero = spark.createDataFrame([("Online", Decimal("0.00")), ("Offline", Decimal("0.00"))], "sales_channel string, total_revenue decimal(18,2)")
    assert [r.revenue_share for r in with_share(zero).collect()] == [None, None]
    some = spark.createDataFrame([("Online", Decimal("3.00")), ("Offline", Decimal("1.00"))], "sales_channel string, total_revenue decimal(18,2)")
    assert sorted(r.revenue_share for r in with_share(some).collect()) == [0.25, 0.75]


def test_large_prices_are_multiplied_exactly(spark):
    row = spark.createDataFrame([(10000004999.9995, 0.999999, 1)], "price double, discount double, quantity long")
    assert row.select(line_revenue(F.col("price"), F.col("quantity"), F.col("discount")).alias("r")).first().r == Decimal("10000.00")
