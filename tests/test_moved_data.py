"""Large tables: what has to cross the network or be stored is kept small, and the rows stay the same."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.privacy import digest_bytes, digest_text
from tillroll.operators.cleaning import drop_exact_duplicates, drop_scattered_duplicates
from tillroll.plans.silver import silver_of_drops


def _rows(spark):
    # Made-up rows: some have copies, and NULLs and both zeros count as equal values.
    rows = [(i, f"t{i}", float(i)) for i in range(200)] + [(7, "t7", 7.0)] * 3 + [(None, None, 0.0), (None, None, -0.0), (None, "x", None)]
    return spark.createDataFrame(rows, "id long, label string, value double").repartition(4)


def test_scattered_duplicates_are_dropped_like_any_others(spark):
    df = _rows(spark)
    expected = sorted(map(str, drop_exact_duplicates(df).select("id", "label", F.abs("value")).collect()))
    for limit in (1_000, 0):
        found = drop_scattered_duplicates(df, max_repeated=limit)
        assert sorted(map(str, found.select("id", "label", F.abs("value")).collect())) == expected


def test_rows_without_copies_are_not_shuffled(spark):
    plan = drop_scattered_duplicates(_rows(spark).where("id is not null"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
    assert plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")


def test_digests_travel_as_bytes(spark):
    texts = [("0a" * 32,), ("MASKED_NONE",), ("",), (None,)]
    df = spark.createDataFrame(texts, "digest string").select("digest", digest_bytes(F.col("digest")).alias("moved"))
    out = df.select("digest", digest_text(F.col("moved")).alias("back"), F.length("moved").alias("size")).collect()
    assert [r.back for r in out] == [t for t, in texts]
    assert out[0].size == 32


def test_drops_are_brought_together_before_contacts_are_masked(spark):
    day = dt.datetime(2024, 6, 1, 1, 0)
    # One made-up sale.
    feed = spark.createDataFrame([("T1", 7, "a@example.com", 1, 10.0, 0.0, "2024-05-31", day)], "transaction_id string, product_id long, email string, quantity long, price double, discount double, transaction_date string, loaded_at timestamp")
    silver = silver_of_drops({"feed": feed}, spark.createDataFrame([(7, 10.0)], "product_id long, price double"), [day])
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sha2") < plan.index("RebalancePartitions")
    assert silver.count() == 1
