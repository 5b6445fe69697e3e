"""Standard product labels, sales keyed more than once, and discounts as amounts."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.config import DEFAULT_CONFIG
from tillroll.operators.pricing import with_revenue, with_standard_products
from tillroll.operators.reports import revenue_by_standard_category


def test_sales_of_one_product_land_in_one_group(spark):
    sales = spark.createDataFrame(
        [(1, "Clot", D("10.00")), (1, "Clothing", D("5.01")), (2, "Toys", D("1.00")), (9, "Toys", D("2.00")), (None, "Toys", D("4.00"))],
        "product_id long, category string, revenue decimal(18,2)",
    )
    products = spark.createDataFrame([(1, " blue SHIRT ", " clothing"), (2, "Robot", None)], "product_id long, product_name string, category string")
    joined = with_standard_products(sales, products, DEFAULT_CONFIG.category_mapping)
    assert {(r.standard_product_name, r.standard_category) for r in joined.where("product_id = 1").collect()} == {("Blue Shirt", "Clothing")}
    got = [tuple(r) for r in revenue_by_standard_category(joined).collect()]
    assert got == [("Clothing", D("15.01"), 2, D("7.51")), ("Unknown", D("7.00"), 3, D("2.33"))]


def test_totals_equal_those_of_silver(spark, odd_dir):
    silver = jobs.silver(spark, odd_dir)
    report = jobs.revenue_by_standard_category_job(spark, odd_dir)
    total = silver.agg(F.sum("revenue"), F.count("*")).first()
    assert report.agg(F.sum("total_revenue"), F.sum("transaction_count")).first() == total
    assert jobs.silver_standard_products_job(spark, odd_dir).columns == [*silver.columns, "standard_product_name", "standard_category"]


def test_rekeyed_sales_keep_the_copy_that_landed_last(spark, odd_dir):
    silver = jobs.silver(spark, odd_dir)
    kept = jobs.resolve_rekeyed_sales_job(spark, odd_dir)
    assert kept.columns == silver.columns
    latest = {r[0]: r[1] for r in silver.groupBy("transaction_id").agg(F.max("loaded_at")).collect()}
    rows = kept.collect()
    assert len(rows) == len(latest) and all(r.loaded_at == latest[r.transaction_id] for r in rows)
    assert set(map(str, rows)) <= set(map(str, silver.collect()))


def test_discount_as_an_amount_comes_off_each_unit(spark):
    df = spark.createDataFrame([(100.0, 2, 10.0), (100.0, 2, 0.1), (5.0, 1, 7.0), (5000.0, 1, 2000.0)], "price double, quantity long, discount double")
    assert [r.revenue for r in with_revenue(df, kind="amount").collect()] == [D("180.00"), D("199.80"), D("-2.00"), D("3000.00")]
