"""Raw feeds to silver rows, with every intermediate stage available by name.

The stages form one lazy plan. Asking for an early stage costs only the work
up to it; asking for ``silver`` runs all of them in one pass with a single
shuffle of fact rows (the exact de-duplication) and a broadcast product join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.checkpoints import settled
from tillroll.config import DEFAULT_CONFIG, FEED_SCHEMA, MASKED_NONE, NOT_PROVIDED, SILVER_COLUMNS, UNKNOWN, CleaningConfig
from tillroll.functions.privacy import mask_contact
from tillroll.operators.asof import last_before
from tillroll.operators.cleaning import (
    conform_schema,
    drop_exact_duplicates,
    drop_scattered_duplicates,
    fill_missing,
    keep_positive,
    latest_by_key,
    map_values,
    normalize_column_names,
    standardize_text,
    union_sources,
)
from tillroll.operators.dates import resolve_date, with_date_parts
from tillroll.operators.pricing import backfill, enrich, fits_broadcast, keep_nonnegative, standard_prices, with_revenue
from tillroll.operators.privacy import mask_pii
from tillroll.operators.quality import rejection_reason
from tillroll.sources.feeds import conform_feed, conform_products, landed_in, landing_spans


@dataclass(frozen=True)
class SilverStages:
    """Each step of the silver build, in order; every field is a lazy DataFrame."""

    union: DataFrame
    deduplicated: DataFrame
    categorical_filled: DataFrame
    customer_filled: DataFrame
    quantity_valid: DataFrame
    standardized: DataFrame
    categories_mapped: DataFrame
    dates_resolved: DataFrame
    date_parts: DataFrame
    masked: DataFrame
    prices: DataFrame
    enriched: DataFrame
    backfilled: DataFrame
    priced: DataFrame
    silver: DataFrame


def silver_with_contacts(feeds: Mapping[str, DataFrame], products: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver rows with their raw contact columns instead of the digests. For use inside a job, never to be published."""
    return silver_stages(feeds, products, replace(config, pii_columns=()), deduplicate=drop_scattered_duplicates).silver


def latest_sales(feeds: Mapping[str, DataFrame], products: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver with one row per transaction id, the copy that landed last.

    Contacts are masked after the copies have been brought together, because
    their digests are several times longer and don't compress.
    """
    rows = silver_with_contacts(feeds, products, config)
    digests = {masked: mask_contact(F.col(raw), MASKED_NONE) for raw, masked in config.pii_columns if raw in rows.columns}
    published = order_silver(mask_pii(rows, config.pii_columns, MASKED_NONE)).columns
    latest = latest_by_key(rows, tie=F.xxhash64(*[digests.get(c, F.col(c)) for c in published]))
    return order_silver(mask_pii(latest, config.pii_columns, MASKED_NONE))


def silver_last_sale_price(feeds: Mapping[str, DataFrame], products: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silver whose missing prices come from the product's last sale before that day, else from the product table.

    ``price_source`` says where each price is from: ``sale``, ``last_sale`` or
    ``product_table``. Only prices above 0 count as sale prices, and of several
    on one day the smallest. Filled prices are never passed on.
    """
    s = silver_stages(feeds, products, config)
    key, day, price = config.key_column, config.date_column, config.price_column
    # One row for each product and day, kept because it is read several times.
    days = settled(s.masked.groupBy(key, day).agg(F.min(F.when(F.col(price) > 0, F.col(price))).alias(price), F.max(F.col(price).isNull()).alias("_asks")))
    known = days.where(F.col(price).isNotNull()).drop("_asks")
    last = last_before(days.where("_asks"), known, key, day, price).withColumnsRenamed({key: "_key", day: "_day", price: "_last_sale"})
    if fits_broadcast(last, config.broadcast_max_rows):
        last = F.broadcast(last)
    # Rows with a price look nothing up.
    asks = F.col(price).isNull()
    rows = s.enriched.join(last, (F.when(asks, F.col(key)) == F.col("_key")) & (F.when(asks, F.col(day)) == F.col("_day")), "left").drop("_key", "_day")
    source = F.when(~asks, "sale").when(F.col("_last_sale").isNotNull(), "last_sale").otherwise("product_table")
    rows = rows.withColumn("price_source", source).withColumn(price, F.coalesce(price, "_last_sale")).drop("_last_sale")
    priced = with_revenue(backfill(rows, price), price, config.quantity_column, config.discount_column, config.discount_kind)
    return order_silver(keep_nonnegative(priced, "revenue"))


def order_silver(df: DataFrame) -> DataFrame:
    """Silver's published column order; columns silver does not know follow at the end."""
    known = [c for c in SILVER_COLUMNS if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in SILVER_COLUMNS])


def clean_stages(
    deduplicated: DataFrame,
    products: DataFrame,
    config: CleaningConfig = DEFAULT_CONFIG,
    filters: bool = True,
) -> dict[str, DataFrame]:
    """The row-at-a-time steps after de-duplication; each is a stateless projection or filter.

    Shared by the batch build and the streaming build, which differ only in how
    rows arrive and are de-duplicated. With ``filters=False`` no row is dropped,
    so rejected rows can be classified instead.
    """
    s: dict[str, DataFrame] = {}
    s["categorical_filled"] = fill_missing(deduplicated, config.categorical_columns, UNKNOWN)
    s["customer_filled"] = fill_missing(s["categorical_filled"], config.customer_columns, NOT_PROVIDED)
    s["quantity_valid"] = keep_positive(s["customer_filled"], config.quantity_column) if filters else s["customer_filled"]
    s["standardized"] = standardize_text(s["quantity_valid"], exclude=(*config.text_exclude, config.key_column))
    s["categories_mapped"] = map_values(s["standardized"], "category", config.category_mapping)
    s["dates_resolved"] = resolve_date(s["categories_mapped"], config.date_column, config.date_formats, config.landing_column)
    s["date_parts"] = with_date_parts(s["dates_resolved"], config.date_column)
    s["masked"] = mask_pii(s["date_parts"], config.pii_columns, MASKED_NONE)
    s["prices"] = standard_prices(products, config.key_column, config.price_column)
    s["enriched"] = enrich(s["masked"], s["prices"], on=config.key_column, broadcast_max_rows=config.broadcast_max_rows)
    s["backfilled"] = backfill(s["enriched"], config.price_column)
    s["priced"] = with_revenue(
        s["backfilled"], config.price_column, config.quantity_column, config.discount_column, config.discount_kind
    )
    s["silver"] = order_silver(keep_nonnegative(s["priced"], "revenue") if filters else s["priced"])
    return s


def silver_stages(
    feeds: Mapping[str, DataFrame],
    products: DataFrame,
    config: CleaningConfig = DEFAULT_CONFIG,
    row_filter: Column | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] = drop_exact_duplicates,
) -> SilverStages:
    """Build every stage from raw feeds (any headers, loosely typed) and the raw product table.

    ``row_filter`` restricts the conformed rows before de-duplication, for
    example to some drops; it must not split a group of exact copies.
    ``deduplicate`` keeps one row of each such group.
    """
    union = union_sources(*[conform_feed(raw) for raw in feeds.values()])
    if row_filter is not None:
        union = union.where(row_filter)
    deduplicated = deduplicate(union)
    rest = clean_stages(deduplicated, conform_products(products), config)
    return SilverStages(union=union, deduplicated=deduplicated, **rest)


#: Periods of landing that can be built together, with the days that each covers at most.
PERIOD_DAYS = {"day": 1, "week": 7, "month": 31}


def silver_of_drops(
    feeds: Mapping[str, DataFrame],
    products: DataFrame,
    drops: Sequence,
    config: CleaningConfig = DEFAULT_CONFIG,
    period: str | None = None,
) -> DataFrame:
    """Silver rows of some drops, reading little else of the feeds.

    Rows of one drop or period are brought together, ready to be written to
    its partition. That happens before contacts are masked, because digests are
    several times longer and don't compress. A large one is split over tasks.

    ``drops`` are ``loaded_at`` values or, with a ``period``, the starts of the
    periods to build. One of them may be None.
    """
    times = [d for d in drops if d is not None]
    chosen = (F.date_trunc(period, "loaded_at") if period else F.col("loaded_at")).isin(times)
    if len(times) < len(drops):
        chosen = chosen | F.col("loaded_at").isNull()
    elif times:
        spans = landing_spans(times, PERIOD_DAYS.get(period, 0))
        feeds = {name: landed_in(raw, spans) for name, raw in feeds.items()}

    def together(rows: DataFrame) -> DataFrame:
        rows = drop_scattered_duplicates(rows).withColumn("_landed", F.date_trunc(period, "loaded_at") if period else F.col("loaded_at"))
        return rows.hint("rebalance", "_landed").drop("_landed")

    return silver_stages(feeds, products, config, row_filter=chosen, deduplicate=together).silver


def classified_rows(
    feeds: Mapping[str, DataFrame], products: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every distinct input row, carried through all steps without filtering, with why it is kept or not.

    Adds ``_copies`` (how many input rows it stands for), ``_raw`` (its conformed
    price and date text, before back-fill and parsing) and ``reason``
    (``published`` or the first rule that rejects it). One grouping shuffle, as
    in the silver build.
    """
    union = union_sources(*[conform_feed(raw) for raw in feeds.values()])
    grouped = union.groupBy(*union.columns).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = grouped.withColumn(
        "_raw", F.struct(F.col(config.price_column).alias("price"), F.col(config.date_column).alias("transaction_date"))
    )
    priced = clean_stages(grouped, conform_products(products), config, filters=False)["priced"]
    return priced.withColumn("reason", rejection_reason(F.col(config.quantity_column), F.col("revenue")))


def price_flagged_rows(
    feeds: Mapping[str, DataFrame], products: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rows with a valid quantity, each flagged ``_price_was_nan`` if a raw copy of it had a NaN price.

    Conforming turns NaN into NULL, so a NaN copy and a NULL copy of a row
    collapse into one row in de-duplication; the flag is the maximum over them.
    """
    frames = []
    for raw in feeds.values():
        named = normalize_column_names(raw)
        p = F.col(config.price_column)
        if isinstance(named.schema[config.price_column].dataType, T.StringType):
            flag = F.lower(F.trim(p)) == "nan"
        else:
            flag = F.isnan(p)
        frames.append(conform_schema(named.withColumn("_price_was_nan", F.coalesce(flag, F.lit(False))), FEED_SCHEMA))
    union = union_sources(*frames)
    keys = [c for c in union.columns if c != "_price_was_nan"]
    grouped = union.groupBy(*keys).agg(F.max("_price_was_nan").alias("_price_was_nan"))
    return keep_positive(grouped, config.quantity_column)


def build_silver(
    feeds: Mapping[str, DataFrame], products: DataFrame, config: CleaningConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cleaned, pseudonymised, priced sale rows with exact revenue, for publishing.

    Copies are looked for at once, so that the sale lines need not cross the network.
    """
    return silver_stages(feeds, products, config, deduplicate=drop_scattered_duplicates).silver
