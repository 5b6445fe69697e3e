"""Estimates and learned predictions meet their accuracy promises."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.config import CANONICAL_CATEGORIES
from tillroll.operators import reports
from tillroll.operators.imputation import impute_category, naive_bayes_labels, name_key


def test_customer_estimate_within_ten_percent_and_exact_when_small(spark, medium_dir):
    silver = jobs.silver(spark, medium_dir)
    exact = {r.city: (r.transaction_count, r.unique_customers) for r in reports.revenue_by_city(silver).collect()}
    approx = {r.city: (r.transaction_count, r.unique_customers_estimate) for r in reports.approx_customers_by_city(silver).collect()}
    assert exact.keys() == approx.keys()
    for city, (count, true) in exact.items():
        got_count, estimate = approx[city]
        assert got_count == count
        if true < 100:
            assert estimate == true, city
        assert abs(estimate - true) <= 0.1 * true, city


def test_imputation_matches_the_labelled_majority(spark, small_dir):
    silver = jobs.silver(spark, small_dir)
    predicted = impute_category(silver)
    assert predicted.count() == silver.where((F.col("category") == "Unknown") & F.col("product_name").isNotNull()).count()
    labelled = silver.where(F.col("category").isin(list(CANONICAL_CATEGORIES))).withColumn("k", name_key(F.col("product_name")))
    best = Window.partitionBy("k").orderBy(F.desc("n"), "category")
    truth = (labelled.groupBy("k", "category").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("r", F.row_number().over(best)).where("r = 1").select("k", F.col("category").alias("truth")))
    scored = predicted.withColumn("k", name_key(F.col("product_name"))).join(truth, "k")
    total, right = scored.agg(F.count(F.lit(1)), F.count_if(F.col("truth") == F.col("predicted_category"))).first()
    assert total > 0 and right >= 0.9 * total
    assert set(r.predicted_category for r in predicted.collect()) <= set(CANONICAL_CATEGORIES)


def test_word_model_generalises_to_unseen_names(spark, medium_dir):
    silver = jobs.silver(spark, medium_dir)
    keyed = silver.withColumn("_key", name_key(F.col("product_name")))
    labelled = keyed.where(F.col("category").isin(list(CANONICAL_CATEGORIES)) & F.col("_key").isNotNull()).select("_key", "category")
    fold = F.abs(F.xxhash64("_key")) % 5
    train, test = labelled.where(fold != 0), labelled.where(fold == 0)
    model = naive_bayes_labels(train, test.select("_key").distinct())
    n, right = test.join(model, "_key").agg(F.count(F.lit(1)), F.count_if(F.col("category") == F.col("_model"))).first()
    assert n > 0 and right >= 0.9 * n


def test_imputation_ignores_case_of_the_name(spark):
    # Made-up lines: the same product spelled in two cases, one labelled and one not.
    rows = [("T1", "Zentro Kettle", "Kitchen")] * 3 + [("T2", "zentro kettle", "Unknown"), ("T3", "Orbix Mouse", "Electronics"), ("T4", "ORBIX MOUSE", "Unknown")]
    silver = spark.createDataFrame(rows, "transaction_id string, product_name string, category string")
    got = {r.transaction_id: r.predicted_category for r in impute_category(silver).collect()}
    assert got == {"T2": "Kitchen", "T4": "Electronics"}


def test_imputation_reads_the_words_of_unseen_names(spark):
    # Made-up lines: the unlabelled names never occur labelled, but their words do;
    # "Ravo" is shared by both categories, so the product word decides.
    rows = (
        [("K", "Zentro Kettle", "Kitchen"), ("K", "Ravo Tawa", "Kitchen"), ("E", "Orbix Mouse", "Electronics"), ("E", "Ravo Monitor", "Electronics")]
        + [("U1", "Ravo Kettle Max", "Unknown"), ("U2", "Ravo Mouse", "Unknown"), ("U3", "Quila", "Unknown")]
    )
    silver = spark.createDataFrame(rows, "transaction_id string, product_name string, category string")
    got = {r.transaction_id: r.predicted_category for r in impute_category(silver).collect()}
    assert got["U1"] == "Kitchen" and got["U2"] == "Electronics" and got["U3"] in ("Kitchen", "Electronics")


def test_customer_sketches_merge_to_the_same_estimate(spark, small_dir):
    silver = jobs.silver(spark, small_dir)
    direct = {r.city: r.unique_customers_estimate for r in reports.approx_customers_by_city(silver).collect()}
    # Sketch each year separately, then merge: the union of the parts estimates the whole.
    parts = reports.customer_sketches(silver, keys=("city", "year"))
    merged = parts.groupBy("city").agg(F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("estimate"))
    assert {r.city: r.estimate for r in merged.collect()} == direct
