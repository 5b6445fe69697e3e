"""Watch the prices of each nightly drop, before they distort the reports.

Every sale price is compared with the standard price of its product. A drop is
summed up once, in a row with a small sketch of these ratios. Sketches of
earlier drops merge into one, so a new drop is judged without reading any
earlier sale again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.pricing import STANDARD_PRICE, enrich, standard_prices
from tillroll.sources.feeds import RetailSources, conform_feed, conform_products, landed_near
from tillroll.sources.tables import attach_existing, ensure_database, publish, read_table, table_exists

SUMMARIES_TABLE = "retail_drop_summaries"
#: Size of a sketch; its medians are off by less than half a percent of the ranks.
SKETCH_SIZE = 1000


def summarize_drops(rows: DataFrame, products: DataFrame) -> DataFrame:
    """One row for each ``source`` and ``loaded_at``: rows, missing prices, and a sketch of ``price`` over standard price."""
    priced = enrich(rows, standard_prices(products))
    ratio = F.when((F.col("price") > 0) & (F.col(STANDARD_PRICE) > 0), F.col("price") / F.col(STANDARD_PRICE))
    return priced.groupBy("source", "loaded_at").agg(
        F.count("*").alias("row_count"), F.count_if(F.col("price").isNull()).alias("missing_price_rows"), F.count(ratio).alias("ratio_count"),
        F.kll_sketch_agg_double(ratio, F.lit(SKETCH_SIZE)).alias("ratios"),
    )


def judge_drops(summaries: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each drop's median price ratio beside that of all earlier drops of its source.

    ``is_shifted`` says that it is more than ``factor`` times higher or lower.
    Without prices to compare the medians are NULL and nothing is shifted.
    """
    earlier = Window.partitionBy("source").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("ratio_count") > 0, F.col("ratios"))
    median = lambda sketch, count: F.when(count > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))
    out = summaries.select("*", F.kll_merge_agg_double(known).over(earlier).alias("_before"), F.sum("ratio_count").over(earlier).alias("_count"))
    out = out.withColumns({"median_ratio": median(F.col("ratios"), F.col("ratio_count")), "usual_ratio": median(F.col("_before"), F.col("_count"))})
    shifted = (F.col("median_ratio") > factor * F.col("usual_ratio")) | (factor * F.col("median_ratio") < F.col("usual_ratio"))
    return out.select("source", "loaded_at", "row_count", "missing_price_rows", "median_ratio", "usual_ratio", F.coalesce(shifted, F.lit(False)).alias("is_shifted"))


def watch_drops(spark: SparkSession, sources: RetailSources, database: str) -> DataFrame:
    """Sum up the drops that landed since the last call and judge all of them.

    Drops are taken in landing order. Each feed is read only from the last
    summed-up drop onwards.
    """
    ensure_database(spark, database)
    attach_existing(spark, SUMMARIES_TABLE, database)
    known = read_table(spark, SUMMARIES_TABLE, database) if table_exists(spark, SUMMARIES_TABLE, database) else None
    last = {} if known is None else {r.source: r.last for r in known.groupBy("source").agg(F.max("loaded_at").alias("last")).collect()}
    parts = []
    for name, raw in sources.feeds.items():
        if name in last:
            rows = conform_feed(landed_near(raw, last[name], dt.datetime(9000, 1, 1))).where(F.col("loaded_at") > F.lit(last[name]))
        else:
            rows = conform_feed(raw)
        parts.append(summarize_drops(rows.select(F.lit(name).alias("source"), "loaded_at", "product_id", "price"), conform_products(sources.products)))
    new = parts[0]
    for part in parts[1:]:
        new = new.unionByName(part)
    return judge_drops(publish(spark, new if known is None else known.unionByName(new), SUMMARIES_TABLE, database))
