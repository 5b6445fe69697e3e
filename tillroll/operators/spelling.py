"""Bring differently spelled labels together under one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.checkpoints import settled
from tillroll.config import UNKNOWN
from tillroll.functions.money import money_sum
from tillroll.operators.linking import linked_groups

#: Shorter names differ in one letter too easily.
MIN_LENGTH = 5


def spelling_links(forms: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``form`` values that one inserted, deleted or replaced character turns into each other.

    Two such forms become equal when the right character is left out of one or
    both, so only forms that share a shortened form are compared.
    """
    long = forms.where(F.char_length("form") >= MIN_LENGTH).select("form").distinct()
    without = F.transform(F.sequence(F.lit(1), F.char_length("form")), lambda i: F.concat(F.substr("form", F.lit(1), i - 1), F.substr("form", i + 1)))
    short = long.select("form", F.explode(F.array_distinct(F.concat(F.array("form"), without))).alias("short"))
    pairs = short.select(F.col("form").alias("a"), "short").join(short.select(F.col("form").alias("b"), "short"), "short").where("a < b")
    return pairs.where(F.levenshtein("a", "b") <= 1).select("a", "b").distinct()


def city_spelling_groups(silver: DataFrame) -> DataFrame:
    """One row for each city as written, with the spelling that stands for its group.

    Case, hyphens and white space don't matter, nor does one wrong character in
    names of five or more. Groups reach through chains of such cities. The
    city with the most rows gives its name to the group. ``Unknown`` and NULL
    stay alone.
    """
    cities = settled(silver.groupBy("city").agg(F.count("*").alias("transaction_count"), money_sum(F.col("revenue")).alias("total_revenue")))
    form = F.regexp_replace(F.lower("city"), r"[-\s\x{85}\p{Z}]+", "")
    named = cities.where(F.col("city") != UNKNOWN).select("city", "transaction_count", form.alias("form"))
    groups = linked_groups(spelling_links(named)).select(F.col("node").alias("form"), "root")
    named = named.join(groups, "form", "left").withColumn("root", F.coalesce("root", "form"))
    best = Window.partitionBy("root").orderBy(F.desc("transaction_count"), "city")
    named = named.select(F.col("city").alias("of"), F.first("city").over(best).alias("standard_city"))
    joined = cities.join(named, F.col("city") == F.col("of"), "left")
    return joined.select("city", F.coalesce("standard_city", "city").alias("standard_city"), "transaction_count", "total_revenue")
