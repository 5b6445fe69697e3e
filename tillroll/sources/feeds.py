"""Reading and conforming the raw transaction feeds and the product table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import FEED_SCHEMA, PRODUCT_SCHEMA
from tillroll.operators.cleaning import conform_schema, normalize_column_names

FEED_TABLES = ("txn_feed_a", "txn_feed_b")
PRODUCT_TABLE = "product_details"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailSources:
    """The raw inputs of one run: named transaction feeds and the product table."""

    feeds: Mapping[str, DataFrame]
    products: DataFrame


def load_sources(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str] = FEED_TABLES,
    products: str = PRODUCT_TABLE,
) -> RetailSources:
    """Raw feeds and product table stored as Parquet tables in one folder."""
    return RetailSources(
        feeds={name: read_parquet_table(spark, folder, name) for name in feeds},
        products=read_parquet_table(spark, folder, products),
    )


def conform_feed(raw: DataFrame) -> DataFrame:
    """Normalise the headers of one raw feed and cast it to the declared feed schema."""
    return conform_schema(normalize_column_names(raw), FEED_SCHEMA)


def landed_near(raw: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Rows of a raw feed that landed between ``first`` and ``last``, give or take a day."""
    return landed_in(raw, [(first, last)])


def landing_spans(starts: Iterable[dt.datetime], days: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """First and last times that cover ``days`` days from each start, as few as possible; neighbours within two days are one."""
    spans: list[tuple[dt.datetime, dt.datetime]] = []
    for start in sorted(starts):
        end = start + dt.timedelta(days=days)
        if spans and start <= spans[-1][1] + dt.timedelta(days=2):
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def landed_in(raw: DataFrame, spans: Sequence[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Rows of a raw feed that landed in one of the ``spans``, give or take a day.

    The times are compared in the column's own type, so the filter reaches the
    files; the day of slack covers changes of the clock. A feed that holds
    times as text comes back whole.
    """
    named = normalize_column_names(raw)
    kind = named.schema["loaded_at"].dataType
    if not isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return named
    slack = dt.timedelta(days=1)
    inside = [F.col("loaded_at").between(F.lit(first - slack).cast(kind), F.lit(last + slack).cast(kind)) for first, last in spans]
    return named.where(reduce(or_, inside))


def conform_products(raw: DataFrame) -> DataFrame:
    """Normalise the headers of the product table and cast it to the declared product schema."""
    return conform_schema(normalize_column_names(raw), PRODUCT_SCHEMA)


def conform_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of every feed under the declared schema, led by a ``source`` column naming its feed."""
    frames = [conform_feed(raw).select(F.lit(name).alias("source"), "*") for name, raw in feeds.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
