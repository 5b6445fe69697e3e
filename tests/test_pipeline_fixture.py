"""End-to-end rules on a hand-made pair of feeds whose every result is worked out by hand.

All rows here are made up for the test: invented products, cities and e-mail
addresses chosen to hit one cleaning rule each.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.config import SILVER_COLUMNS
from tillroll.operators import reports
from tillroll.plans.silver import build_silver, silver_stages

CAL = "java.util.GregorianCalendar[ERA=?,YEAR=2024,MONTH=0,WEEK_OF_YEAR=?,WEEK_OF_MONTH=?,DAY_OF_MONTH=15,DAY_OF_YEAR=?]"
NAN = float("nan")
LOADED = dt.datetime(2024, 6, 1, 1, 0)

# (row, feed, product_id, product_name, category, city, sales_channel, email, quantity, price, discount, date)
ROWS = [
    (1, 1, 1, "laptop", "elec", "delhi", "online", "a@example.com", 2, 100.0, 0.1, "03-04-2024"),
    (1, 2, 1, "laptop", "elec", "delhi", "online", "a@example.com", 2, 100.0, 0.1, "03-04-2024"),
    (3, 2, 1, "LAPTOP", "Electronics", "DELHI", "Online", " A@Example.com ", 2, 100.0, 0.1, "03-04-2024"),
    (4, 1, 2, "sofa", "FURN", "mumbai", "offline", "b@example.com", 1, None, 0.0, "25-03-2024"),
    (5, 1, 3, "mixer", "home", None, None, None, 3, NAN, 0.25, "2024-04-15"),
    (6, 2, 3, "mixer", None, "delhi", "online", "Not Provided", 1, 40.0, 0.0, "04/05/2024"),
    (7, 2, 2, "sofa", "Furniture", "mumbai", "offline", "", 1, 200.0, 0.5, "13/05/2024"),
    (8, 1, 1, "laptop", "elec", "mumbai", "online", "c@example.com", 1, 100.0, 0.0, CAL),
    (9, 1, 9, "scarf", "clot", "delhi", "offline", "c@example.com", 1, 1.005, 0.0, "n/a"),
    (10, 1, 1, "laptop", "elec", "delhi", "online", "a@example.com", 0, 100.0, 0.0, "2024-05-01"),
    (11, 2, 1, "laptop", "elec", "delhi", "online", "a@example.com", None, 100.0, 0.0, "2024-05-01"),
    (12, 2, 1, "laptop", "elec", "delhi", "online", "a@example.com", 1, 100.0, 1.5, "2024-05-01"),
    (13, 1, 1, "laptop", "elec", "delhi", "online", "a@example.com", 1, 100.0, None, "2024-05-01"),
    (14, 2, 9, "scarf", "clot", "delhi", "online", "a@example.com", 1, None, 0.0, "2024-05-01"),
    (15, 2, 3, "mixer", "Home Appliances", "mumbai", "online", "b@example.com", 1, 40.0, 1.0, "2024-05-20"),
]

FEED_1 = (
    "transaction_id string, `Product ID` bigint, `Product Name` string, category string, city string, "
    "`Sales-Channel` string, email string, quantity bigint, price double, discount double, "
    "transaction_date string, loaded_at timestamp"
)
# Feed 2 lists its columns in another order and carries quantity as text.
FEED_2 = (
    "city string, transaction_id string, product_id bigint, product_name string, category string, "
    "sales_channel string, email string, quantity string, price double, discount double, "
    "transaction_date string, loaded_at timestamp"
)


def feeds(spark, drop=()):
    one = [(f"T{r}", p, n, c, ci, ch, e, q, pr, d, t, LOADED) for r, f, p, n, c, ci, ch, e, q, pr, d, t in ROWS if f == 1]
    two = [
        (ci, f"T{r}", p, n, c, ch, e, None if q is None else f"{q}.0" if r % 2 else f" {q}", pr, d, t, LOADED)
        for r, f, p, n, c, ci, ch, e, q, pr, d, t in ROWS
        if f == 2
    ]
    a = spark.createDataFrame(one, FEED_1)
    b = spark.createDataFrame(two, FEED_2)
    for col in drop:
        a = a.drop(*[c for c in a.columns if c.lower().replace("-", "_").replace(" ", "_") == col])
        b = b.drop(col)
    return {"feed_1": a, "feed_2": b}


def products(spark, repeat=False):
    rows = [(1, "Laptop", "Electronics", 100.0), (2, "Sofa", "Furniture", 250.0), (3, "Mixer", "Kitchen", 40.0)]
    if repeat:
        rows.append((2, "Sofa", "Furniture", 260.0))
    return spark.createDataFrame(rows, "`Product ID` bigint, product_name string, category string, `Price` double")


@pytest.fixture(scope="module")
def silver(spark):
    return build_silver(feeds(spark), products(spark)).cache()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_silver_rows_and_columns(silver):
    assert silver.columns == [c for c in SILVER_COLUMNS if c not in ("customer_name", "customer_email", "customer_phone", "payment_method", "phone_masked")]
    got = {r.transaction_id: (r.transaction_date, r.revenue) for r in silver.collect() if r.transaction_id != "T1"}
    assert got == {
        "T3": (dt.date(2024, 3, 4), D("180.00")),
        "T4": (dt.date(2024, 3, 25), D("250.00")),
        "T5": (dt.date(2024, 4, 15), D("90.00")),
        "T6": (dt.date(2024, 4, 5), D("40.00")),
        "T7": (dt.date(2024, 5, 13), D("100.00")),
        "T8": (dt.date(2024, 1, 15), D("100.00")),
        "T9": (None, D("1.01")),
        "T15": (dt.date(2024, 5, 20), D("0.00")),
    }
    assert silver.where(F.col("transaction_id") == "T1").count() == 1
    assert "email" not in silver.columns and "phone" not in silver.columns


def test_summary(silver):
    assert rows_of(reports.kpi_summary(silver)) == [(D("941.01"), 9, D("104.56"))]


def test_category(silver):
    assert rows_of(reports.revenue_by_category(silver)) == [
        ("Electronics", D("460.00"), 3, D("153.33")),
        ("Furniture", D("350.00"), 2, D("175.00")),
        ("Home Appliances", D("90.00"), 2, D("45.00")),
        ("Unknown", D("40.00"), 1, D("40.00")),
        ("Clot", D("1.01"), 1, D("1.01")),
    ]


def test_city(silver):
    assert rows_of(reports.revenue_by_city(silver)) == [
        ("Mumbai", D("450.00"), 4, 3),
        ("Delhi", D("401.01"), 4, 3),
        ("Unknown", D("90.00"), 1, 1),
    ]


def test_products(silver):
    assert rows_of(reports.product_sales(silver)) == [
        ("Laptop", 5, D("460.00")),
        ("Sofa", 2, D("350.00")),
        ("Mixer", 5, D("130.00")),
        ("Scarf", 1, D("1.01")),
    ]


def test_monthly_and_month_over_month(silver):
    monthly = reports.monthly_trend(silver)
    assert rows_of(monthly) == [
        (None, None, None, D("1.01"), 1),
        (2024, 1, "January", D("100.00"), 1),
        (2024, 3, "March", D("610.00"), 3),
        (2024, 4, "April", D("130.00"), 2),
        (2024, 5, "May", D("100.00"), 2),
    ]
    mom = [(r.month_num, r.mom_pct) for r in reports.month_over_month(monthly).collect()]
    assert mom == [(1, None), (3, None), (4, D("-78.69")), (5, D("-23.08"))]


def test_channel_and_share(silver):
    channels = reports.revenue_by_channel(silver)
    assert rows_of(channels) == [("Online", D("500.00"), 5), ("Offline", D("351.01"), 3), ("Unknown", D("90.00"), 1)]
    shares = reports.with_share(channels.select("sales_channel", "total_revenue"))
    assert abs(sum(r.revenue_share for r in shares.collect()) - 1.0) < 1e-12


def test_rank_and_top(silver):
    products_ = reports.product_sales(silver)
    ranked = {r.product_name: r.revenue_rank for r in reports.rank_by(products_).collect()}
    assert ranked == {"Laptop": 1, "Sofa": 2, "Mixer": 3, "Scarf": 4}
    top = rows_of(reports.top_n(products_, "product_name", 2))
    assert [r[:2] for r in top] == [(1, "Laptop"), (2, "Sofa")]


def test_without_discount(spark):
    s = build_silver(feeds(spark, drop=("discount",)), products(spark))
    assert "discount" not in s.columns
    got = {r.transaction_id: r.revenue for r in s.collect()}
    # Rows 12 and 13 are kept once the discount no longer applies.
    assert got["T12"] == D("100.00") and got["T13"] == D("100.00") and got["T1"] == D("200.00")


def test_reports_sum_to_silver_total(silver):
    total = silver.agg(F.sum("revenue")).first()[0]
    for gold in (reports.revenue_by_category(silver), reports.revenue_by_city(silver),
                 reports.product_sales(silver), reports.revenue_by_channel(silver)):
        assert gold.agg(F.sum("total_revenue")).first()[0] == total
    assert reports.monthly_trend(silver).agg(F.sum("monthly_revenue")).first()[0] == total


def test_stage_laws(spark):
    st = silver_stages(feeds(spark), products(spark))
    assert st.union.count() == len(ROWS)
    assert st.deduplicated.count() == len(ROWS) - 1
    assert st.quantity_valid.count() == len(ROWS) - 3
    assert st.silver.count() == 9


def test_empty_input_summary(spark):
    empty = {name: df.limit(0) for name, df in feeds(spark).items()}
    s = build_silver(empty, products(spark))
    assert rows_of(reports.kpi_summary(s)) == [(None, 0, None)]


def test_same_results_with_ansi_off(spark, silver):
    expected = sorted(rows_of(silver), key=str)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = sorted(rows_of(build_silver(feeds(spark), products(spark))), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert got == expected


def test_large_values_keep_their_revenue(spark):
    # Made-up lines with prices beyond those of any real sale.
    raw = feeds(spark)["feed_1"].limit(1).withColumn("quantity", F.lit(1)).withColumn("discount", F.lit(0.0))
    st = silver_stages({"feed_1": raw.withColumn("price", F.lit(1e12))}, products(spark))
    assert [r.revenue for r in st.silver.collect()] == [D("1000000000000.00")]
    with pytest.raises(Exception, match="revenue exceeds decimal"):
        silver_stages({"feed_1": raw.withColumn("price", F.lit(1e17))}, products(spark)).silver.collect()


@pytest.mark.parametrize("field", ["YEAR=300000", "YEAR=0", "MONTH=2147483647", "MONTH=12", "DAY_OF_MONTH=32"])
def test_calendar_texts_out_of_range_leave_silver_whole(spark, field):
    text = ",".join([field, "YEAR=2024", "MONTH=1", "DAY_OF_MONTH=3"])
    raw = feeds(spark)["feed_1"].limit(1).withColumns({"transaction_date": F.lit(text), "quantity": F.lit(1), "price": F.lit(2.0), "discount": F.lit(0.0)})
    assert [r.year for r in silver_stages({"feed_1": raw}, products(spark)).silver.collect()] == [None]
