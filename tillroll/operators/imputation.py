"""Learned category imputation for sale lines whose category is missing.

Two models are trained from the labelled lines, both as Spark aggregations:

* a name lookup: for each product name (ignoring case and surrounding spaces)
  the category its labelled lines carry most often;
* a multinomial naive Bayes model over the words of the name, for names no
  labelled line carries, so a new "Zentro Kettle Max" still lands in Kitchen.

Predictions are made once per distinct name and joined back to the lines, so
the work grows with the number of names, not of rows, and a hot product
cannot skew it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.checkpoints import settled
from tillroll.config import CANONICAL_CATEGORIES, UNKNOWN
from tillroll.operators.pricing import fits_broadcast


def name_key(c):
    """Product name compared ignoring case and surrounding spaces."""
    return F.lower(F.trim(c))


def _tokens(c):
    return F.filter(F.split(c, r"[^\p{L}\p{N}]+"), lambda t: t != "")


def majority_labels(labelled: DataFrame, key: str = "_key", label: str = "category") -> DataFrame:
    """Per key, the label carried most often (ties to the alphabetically first label)."""
    counts = labelled.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"))
    best = Window.partitionBy(key).orderBy(F.col("_n").desc(), F.col(label).asc())
    return counts.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).select(key, F.col(label).alias("_exact"))


def naive_bayes_labels(labelled: DataFrame, names: DataFrame, key: str = "_key", label: str = "category",
                       alpha: float = 1.0, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Per key of ``names``, the most probable label under a word-level multinomial naive Bayes model.

    Each word's evidence is weighted by how few labels it occurs with
    (log((L + 1) / (labels with the word + 1)) for L labels), so boilerplate
    that every category's names share, such as a warranty note, carries no
    weight; words never seen in training carry none either.

    Training is two aggregations: word counts per (word, label) and one summary
    row per label (lines and words). The summary has at most one row per label,
    so it is read to the driver and folded into the scoring expression; the
    word counts are joined to the words of each name, so only (word, label)
    pairs seen in training are ever formed.
    """
    words = labelled.select(label, F.explode(_tokens(F.col(key))).alias("_w"))
    word_label = words.groupBy("_w", label).agg(F.count(F.lit(1)).alias("_n"))
    per_label = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_docs")).join(
        words.groupBy(label).agg(F.count(F.lit(1)).alias("_words")), label, "left"
    )
    summary = sorted((r[label], r["_docs"], r["_words"] or 0) for r in per_label.collect())
    if not summary:
        return names.select(key, F.lit(None).cast("string").alias("_model"))
    n_labels = len(summary)
    word_weight = word_label.groupBy("_w").agg(
        F.log(F.lit(n_labels + 1.0) / (F.count(F.lit(1)) + F.lit(1.0))).alias("_idf")
    )
    vocabulary = word_weight.count()
    all_docs = sum(d for _, d, _ in summary)
    log_alpha = math.log(alpha)

    weighted = word_label.join(word_weight, "_w")
    if fits_broadcast(word_weight, broadcast_max_rows):
        word_weight = F.broadcast(word_weight)
        weighted = F.broadcast(weighted)
    name_words = names.select(key, F.explode(_tokens(F.col(key))).alias("_w"))
    evidence = name_words.join(word_weight, "_w").groupBy(key).agg(F.sum("_idf").alias("_evidence"))
    seen = name_words.join(weighted, "_w").groupBy(key).pivot(label, [lab for lab, _, _ in summary]).agg(
        F.sum(F.col("_idf") * (F.log(F.col("_n") + F.lit(alpha)) - F.lit(log_alpha)))
    )
    scored = names.select(key).join(evidence, key, "left").join(seen, key, "left")
    candidates = []
    for rank, (lab, docs, n_words) in enumerate(summary):
        prior = math.log(docs / all_docs)
        per_unit = log_alpha - math.log(n_words + alpha * vocabulary)
        score = (
            F.lit(prior)
            + F.coalesce(F.col("_evidence"), F.lit(0.0)) * F.lit(per_unit)
            + F.coalesce(F.col(f"`{lab}`"), F.lit(0.0))
        )
        candidates.append(F.struct(score.alias("s"), F.lit(-rank).alias("r"), F.lit(lab).alias("l")))
    best = F.greatest(*candidates) if len(candidates) > 1 else candidates[0]
    return scored.select(key, best.getField("l").alias("_model"))


def impute_category(
    silver: DataFrame,
    labels: Sequence[str] = CANONICAL_CATEGORIES,
    missing: str = UNKNOWN,
    category: str = "category",
    name: str = "product_name",
    broadcast_max_rows: int = 1_000_000,
) -> DataFrame:
    """Predicted category for each line whose category is ``missing`` and whose name is known."""
    # Training reads the lines several times; silver itself is built once.
    keyed = settled(silver.select("transaction_id", name, category, name_key(F.col(name)).alias("_key")))
    labelled = keyed.where(F.col(category).isin(list(labels)) & F.col("_key").isNotNull()).select("_key", category)
    targets = keyed.where((F.col(category) == missing) & F.col(name).isNotNull())
    names = targets.select("_key").distinct()
    exact = majority_labels(labelled, "_key", category)
    learned = naive_bayes_labels(labelled, names, "_key", category, broadcast_max_rows=broadcast_max_rows)
    predicted = names.join(exact, "_key", "left").join(learned, "_key", "left").select(
        "_key", F.coalesce("_exact", "_model").alias("predicted_category")
    )
    # One row per distinct name; broadcast when that is proven small, so a hot
    # product name among the lines to fill cannot skew a shuffled join.
    if fits_broadcast(predicted, broadcast_max_rows):
        predicted = F.broadcast(predicted)
    return targets.join(predicted, "_key", "left").select("transaction_id", name, "predicted_category")
