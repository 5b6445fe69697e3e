"""Product enrichment, price back-fill and revenue operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue
from tillroll.operators.cleaning import map_values, standardize_text

STANDARD_PRICE = "standard_product_price"


def standard_prices(products: DataFrame, key: str = "product_id", price: str = "price") -> DataFrame:
    """One row per product row: the key and its price as ``standard_product_price`` (NaN as NULL)."""
    p = F.col(price)
    return products.select(F.col(key), F.nanvl(p, F.lit(None).cast("double")).alias(STANDARD_PRICE))


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str = "product_id",
    columns: Sequence[str] | None = None,
    broadcast_max_rows: int | None = 1_000_000,
) -> DataFrame:
    """Left outer equi-join of ``df`` to ``dim`` on ``on``; unmatched and NULL keys keep their row.

    The key moves to the first column and the dimension's ``columns`` (all of its
    other columns by default) are added last. A dimension of at most
    ``broadcast_max_rows`` rows is broadcast, so the fact side is not shuffled
    and a hot product key cannot skew the join; a larger one falls back to a
    shuffled join, where adaptive execution splits skewed partitions. Pass
    ``None`` to leave the choice to the optimizer.
    """
    keep = [c for c in dim.columns if c != on] if columns is None else list(columns)
    right = dim.select(on, *keep)
    if broadcast_max_rows is not None and fits_broadcast(right, broadcast_max_rows):
        right = F.broadcast(right)
    return df.join(right, on=on, how="left")


def with_standard_products(sales: DataFrame, products: DataFrame, category_mapping: Mapping[str, str]) -> DataFrame:
    """Add ``standard_product_name`` and ``standard_category`` from the product table to every sale.

    Both are cleaned like the sales' own labels, and NULL where the product is
    unknown or its label is missing.
    """
    names = map_values(standardize_text(products.select("product_id", "product_name", "category")), "category", category_mapping)
    names = names.withColumnsRenamed({"product_name": "standard_product_name", "category": "standard_category"})
    joined = enrich(sales, names)
    return joined.select(*sales.columns, "standard_product_name", "standard_category")


def backfill(df: DataFrame, column: str = "price", fallback: str = STANDARD_PRICE) -> DataFrame:
    """Where ``column`` is NULL or NaN take ``fallback``; zero and negative values stay. Drops ``fallback``."""
    c = F.col(column)
    return df.withColumn(column, F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.col(fallback))).drop(fallback)


def with_revenue(
    df: DataFrame,
    price: str = "price",
    quantity: str = "quantity",
    discount: str | None = "discount",
    kind: str = "fraction",
    output: str = "revenue",
) -> DataFrame:
    """Add exact ``revenue``; the discount term is used only when that column exists."""
    disc = F.col(discount) if discount is not None and discount in df.columns else None
    return df.withColumn(output, line_revenue(F.col(price), F.col(quantity), disc, kind))


def keep_nonnegative(df: DataFrame, column: str = "revenue") -> DataFrame:
    """Keep rows whose ``column`` is >= 0; negative and NULL go."""
    return df.where(F.col(column) >= 0)
