"""Spelling groups, changes between builds, price drift and last known prices, against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re
import uuid
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.asof import last_before
from tillroll.operators.customers import products_bought_together
from tillroll.operators.reports import table_changes
from tillroll.operators.spelling import city_spelling_groups
from tillroll.plans.drift import watch_drops
from tillroll.sources.feeds import RetailSources


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def spellings_by_hand(counts: dict) -> dict:
    form = {c: re.sub(r"[-\s]", "", c.lower()) for c in counts if c not in (None, "Unknown")}
    group = {c: {c} for c in form}
    for a in form:
        for b in form:
            if form[a] == form[b] or min(len(form[a]), len(form[b])) >= 5 and one_edit_apart(form[a], form[b]):
                merged = group[a] | group[b]
                for c in merged:
                    group[c] = merged
    return {c: min(group[c], key=lambda o: (-counts[o], o)) if c in group else c for c in counts}


def assert_spellings(silver):
    counts = {r.city: r["count"] for r in silver.groupBy("city").count().collect()}
    rows = city_spelling_groups(silver).collect()
    assert {r.city: r.standard_city for r in rows} == spellings_by_hand(counts) and len(rows) == len(counts)
    assert {r.city: r.transaction_count for r in rows} == counts


def test_city_spellings_equal_brute_force(spark, odd_dir):
    assert_spellings(jobs.silver(spark, odd_dir))
    rng = random.Random(5)
    names = ["".join(rng.choices("abA- ", k=rng.randrange(3, 9))) for _ in range(150)] + ["Pune", "Pune ", "\tpune", "Puna", "Unknown", "unknowns", None, "Delhi", "New-delhi", "New Delhi"]
    assert_spellings(spark.createDataFrame([(n, D(1)) for n in names for _ in range(rng.randrange(1, 4))], "city string, revenue decimal(18,2)"))


def test_last_value_before_a_day_equals_brute_force(spark):
    rng = random.Random(7)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(500))
    values = {(rng.randrange(4), day()): float(rng.randrange(100)) for _ in range(60)}
    points = [(rng.randrange(5), day()) for _ in range(400)] + [(None, day()), (1, None)]
    expected = {}
    for key, at in points:
        earlier = [(d, v) for (k, d), v in values.items() if k == key and at and d < at]
        if earlier:
            expected[key, at] = max(earlier)[1]
    got = last_before(spark.createDataFrame(points, "k int, d date"), spark.createDataFrame([(*kd, v) for kd, v in values.items()], "k int, d date, v double"), "k", "d", "v")
    assert {(r.k, r.d): r.v for r in got.collect()} == expected and got.count() == len(expected)


def test_changes_cancel_copies_one_for_one(spark):
    schema = "transaction_id string, city string, revenue decimal(18,2)"
    before = spark.createDataFrame([("a", None, D(1))] * 3 + [("b", "x", D(2)), ("c", "x", D(4)), ("d", "x", D(8)), ("d", "y", D(8))], schema)
    after = spark.createDataFrame([("a", None, D(1))] * 2 + [("b", "z", D(3)), ("d", "x", D(8)), ("d", "z", D(9)), ("d", "z", D(9)), ("e", "x", D(5))], schema)
    got = {tuple(r) for r in table_changes(before, after).collect()}
    assert got == {("a", 0, 1, 0, D(3), D(2)), ("b", 0, 0, 1, D(2), D(3)), ("c", 0, 1, 0, D(4), D(0)), ("d", 1, 0, 1, D(16), D(26)), ("e", 1, 0, 0, D(0), D(5))}
    swapped = {(k, less, more, changed, is_, was) for k, more, less, changed, was, is_ in map(tuple, table_changes(after, before).collect())}
    assert swapped == got and table_changes(before, before).count() == 0


def test_a_customer_with_very_many_lines_is_one_basket(spark):
    shop = spark.range(100_000).select(F.lit("shop").alias("email_masked"), (F.col("id") % 300).alias("product_id"))
    others = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 1), ("b", 1), ("c", 1), ("c", None), ("MASKED_NONE", 2)], "email_masked string, product_id long")
    got = [tuple(r) for r in products_bought_together(shop.union(others), min_percent=50).collect()]
    assert got == [(1, 2, 3, 4, 3, 1.0)]


def test_a_drop_in_another_unit_is_flagged(spark):
    rng = random.Random(9)
    prices = {i: 50.0 + i for i in range(20)}
    products = spark.createDataFrame([(i, f"p{i}", "Toys", p) for i, p in prices.items()], "product_id long, product_name string, category string, price double")

    def feed(nights):
        rows = []
        for night in nights:
            for _ in range(60):
                i = rng.randrange(20)
                rows.append((i, prices[i] * rng.uniform(0.8, 1.2) * (100 if night == 7 else 1), dt.datetime(2024, 1, 1 + night, 1)))
            rows.append((None, None, dt.datetime(2024, 1, 1 + night, 1)))
        return RetailSources({"feed": spark.createDataFrame(rows, "product_id long, price double, loaded_at timestamp")}, products)

    database = "drift_" + uuid.uuid4().hex[:8]
    assert watch_drops(spark, feed(range(5)), database).where("is_shifted").count() == 0
    # Earlier nights are no longer in the feed, and a night summed up before is not taken again.
    rows = watch_drops(spark, feed(range(4, 10)), database).orderBy("loaded_at").collect()
    assert [r.loaded_at.day for r in rows] == list(range(1, 11)) and [r.loaded_at.day for r in rows if r.is_shifted] == [8]
    assert all((r.row_count, r.missing_price_rows) == (61, 1) for r in rows) and rows[0].usual_ratio is None and 0.9 < rows[9].usual_ratio < 1.1


def feeds_read(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [transaction_id")


def test_monthly_changes_read_each_feed_once(spark, small_dir):
    assert feeds_read(jobs.revenue_mom_pct_job(spark, small_dir)) == 2


def test_last_sale_prices_are_looked_up_without_reading_the_feeds_again(spark, small_dir):
    assert feeds_read(jobs.silver_last_sale_price_job(spark, small_dir)) == 2


def test_latest_copies_of_sales_are_found_before_contacts_are_masked(spark, small_dir):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "500")
    try:
        plan = jobs.resolve_rekeyed_sales_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
    chosen = [line for line in plan.splitlines() if "max_by(" in line]
    assert chosen and not any("email_masked" in line for line in chosen)
