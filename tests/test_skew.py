"""Hot keys: a third of the rows in one group of copies, one product or one city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.plans.silver import build_silver, silver_stages


def _hot_feed(spark, n=30_000):
    # Made-up sale lines: every third line is the same exact copy, and product 7 in
    # Mumbai carries a third of the rest.
    loaded = dt.datetime(2024, 6, 1, 1, 0)
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("T"), F.col("id").cast("string"))).alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.when(F.col("id") % 3 == 1, F.lit(7)).otherwise(F.col("id") % 50)).cast("bigint").alias("product_id"),
        F.lit("kettle").alias("product_name"),
        F.lit("Kitchen").alias("category"),
        F.when(F.col("id") % 3 == 0, F.lit("Mumbai")).otherwise(F.concat(F.lit("City"), (F.col("id") % 7).cast("string"))).alias("city"),
        F.when(F.col("id") % 3 == 0, F.lit("hot@example.com")).otherwise(F.concat(F.lit("u"), F.col("id").cast("string"), F.lit("@example.com"))).alias("email"),
        F.lit(1).cast("bigint").alias("quantity"),
        F.lit(10.0).alias("price"),
        F.lit(0.0).alias("discount"),
        F.lit("2024-05-31").alias("transaction_date"),
        F.lit(loaded).alias("loaded_at"),
    )
    return base.repartition(8)


def test_hot_copy_group_is_combined_before_the_shuffle(spark):
    feed = _hot_feed(spark)
    products = spark.createDataFrame([(7, 10.0)], "product_id bigint, price double")
    st = silver_stages({"feed": feed}, products)
    assert st.deduplicated.count() == 20_001
    plan = st.deduplicated._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate runs in every map task, ahead of the exchange.
    assert plan.count("HashAggregate") >= 2
    silver = st.silver
    assert silver.count() == 20_001
    assert silver.where(F.col("transaction_id") == "HOT").count() == 1


def test_hot_product_and_city_reports_stay_exact(spark):
    feed = _hot_feed(spark)
    products = spark.createDataFrame([(k, 10.0) for k in range(50)], "product_id bigint, price double")
    silver = build_silver({"feed": feed}, products)
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    cities = {r.city: (r.transaction_count, r.unique_customers) for r in reports.revenue_by_city(silver).collect()}
    assert cities["Mumbai"] == (1, 1)
    assert sum(c for c, _ in cities.values()) == 20_001
    total = silver.agg(F.sum("revenue")).first()[0]
    assert str(total) == "200010.00"
