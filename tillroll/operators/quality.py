"""Data-quality audits: counts that account for every input and dropped row.

Each audit is a single aggregation pass (or a union of a few) over a stage of
the silver build, returned as a small DataFrame instead of printed figures.
Per-column profiles are computed as one aggregate per table and reshaped with
``explode``, so a profile of many columns still scans its input once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import date_layout
from tillroll.functions.money import money_sum
from tillroll.functions.numbers import is_fractional_text, is_number_text
from tillroll.functions.text import strip_whitespace
from tillroll.operators.cleaning import header_collisions, normalize_name
from tillroll.operators.pricing import STANDARD_PRICE, fits_broadcast


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def header_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw and normalised name of each column of each table, with its 1-based position.

    Two raw names of one table that normalise alike raise an error naming both.
    """
    rows = []
    for table, df in tables.items():
        clashes = header_collisions(df.columns)
        if clashes:
            first, second, norm = clashes[0]
            raise ValueError(f"{table}: headers {first!r} and {second!r} both normalise to {norm!r}")
        rows.extend((table, i + 1, raw, normalize_name(raw)) for i, raw in enumerate(df.columns))
    schema = "table_name string, position int, raw_name string, normalized_name string"
    return spark.createDataFrame(rows, schema)


def source_counts(tagged: DataFrame, column_counts: Mapping[str, int], combined_columns: int) -> DataFrame:
    """Rows and columns per input and for their combination, in one aggregation.

    ``tagged`` is the stacked feeds with a ``source`` column and
    ``column_counts`` names every feed, so a feed without rows shows up with 0.
    """
    counts = tagged.groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))
    every = tagged.sparkSession.createDataFrame(list(column_counts.items()), "source string, column_count int")
    per_feed = every.join(counts, "source", "left").select("source", F.coalesce("row_count", F.lit(0)).alias("row_count"), "column_count")
    combined = per_feed.agg(F.lit("combined").alias("source"), F.sum("row_count").alias("row_count"), F.lit(combined_columns).cast("int").alias("column_count"))
    return per_feed.unionByName(combined)


def duplicate_counts(union: DataFrame) -> DataFrame:
    """Rows before and after exact de-duplication, from one grouping of all columns."""
    groups = union.groupBy(*union.columns).agg(F.count(F.lit(1)).alias("_copies"))
    out = groups.agg(F.sum("_copies").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
    out = out.select(F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"), "rows_after")
    return out.withColumn("duplicates_removed", F.col("rows_before") - F.col("rows_after"))


def quantity_counts(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Rows with quantity <= 0, with NULL quantity, and with quantity > 0."""
    q = F.col(column)
    return df.agg(
        _count_if(q <= 0).alias("nonpositive_rows"),
        _count_if(q.isNull()).alias("null_quantity_rows"),
        _count_if(q > 0).alias("remaining_rows"),
    )


def null_counts(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Total rows and rows whose ``column`` is NULL."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), _count_if(F.col(column).isNull()).alias("null_date_rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column``, ordered by the value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.col(column).asc_nulls_first())


def missing_price_counts(df: DataFrame, nan_flag: str = "_price_was_nan", price: str = "price") -> DataFrame:
    """Total rows, rows whose raw price was NaN (``nan_flag``) and rows whose raw price was NULL."""
    nan = F.col(nan_flag)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(nan).alias("nan_price_rows"),
        _count_if(F.col(price).isNull() & ~nan).alias("null_price_rows"),
    )


def revenue_counts(df: DataFrame, column: str = "revenue") -> DataFrame:
    """Rows with negative revenue, with NULL revenue, and with revenue >= 0."""
    r = F.col(column)
    return df.agg(
        _count_if(r < 0).alias("negative_rows"),
        _count_if(r.isNull()).alias("null_revenue_rows"),
        _count_if(r >= 0).alias("remaining_rows"),
    )


REJECTION_REASONS = ("duplicate", "quantity_not_positive", "quantity_null", "revenue_negative", "revenue_null", "published")


def rejection_reason(quantity: Column, revenue: Column) -> Column:
    """Why a de-duplicated row does not reach silver, or ``published`` when it does."""
    return (
        F.when(quantity.isNull(), F.lit("quantity_null"))
        .when(quantity <= 0, F.lit("quantity_not_positive"))
        .when(revenue.isNull(), F.lit("revenue_null"))
        .when(revenue < 0, F.lit("revenue_negative"))
        .otherwise(F.lit("published"))
    )


def drop_counts(classified: DataFrame, copies: str = "_copies", reason: str = "reason") -> DataFrame:
    """Rows per reason, the ``duplicate`` count included; all reasons appear, zero where none.

    ``classified`` holds one row per distinct input row with its number of
    copies and its reason; the counts then sum to the stacked input's rows.
    """
    per_reason = classified.groupBy(reason).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(copies).alias("_copies")
    )
    dup = per_reason.agg(
        F.lit("duplicate").alias(reason), (F.coalesce(F.sum("_copies"), F.lit(0)) - F.coalesce(F.sum("row_count"), F.lit(0))).alias("row_count")
    )
    found = per_reason.select(reason, "row_count").unionByName(dup)
    spark = classified.sparkSession
    every = spark.createDataFrame([(r, i) for i, r in enumerate(REJECTION_REASONS)], f"{reason} string, _order int")
    out = every.join(F.broadcast(found), reason, "left")
    return out.select(reason, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")).orderBy(reason)


def unmatched_products(rows: DataFrame, products: DataFrame, key: str = "product_id", price: str = "price",
                       broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Product ids of ``rows`` absent from ``products`` (NULL forms one group), with rows lacking a price."""
    dim = products.select(key)
    if fits_broadcast(dim, broadcast_max_rows):
        dim = F.broadcast(dim)
    missing = rows.join(dim, key, "left_anti")
    return missing.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"), _count_if(F.col(price).isNull()).alias("rows_without_price")
    )


def product_key_counts(products: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys held by two or more product rows, plus the NULL key if it occurs at all."""
    counts = products.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") >= 2) | F.col(key).isNull())


def backfill_counts(enriched: DataFrame, price: str = "price", fallback: str = STANDARD_PRICE) -> DataFrame:
    """Rows, missing prices, those the product table filled, and those still missing."""
    missing = F.col(price).isNull()
    return enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(missing).alias("price_missing"),
        _count_if(missing & F.col(fallback).isNotNull()).alias("backfilled"),
        _count_if(missing & F.col(fallback).isNull()).alias("still_missing"),
    )


def totals_reconcile(gold_totals: Mapping[str, DataFrame], silver: DataFrame) -> DataFrame:
    """Each gold table's revenue total against silver's; ``gold_totals`` maps a name to (table, column)."""
    parts = [
        df.agg(F.lit(name).alias("table_name"), money_sum(F.col(col)).alias("total"))
        for name, (df, col) in gold_totals.items()
    ]
    parts.append(silver.agg(F.lit(None).cast("string").alias("table_name"), money_sum(F.col("revenue")).alias("total")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    silver_total = F.max(F.when(F.col("table_name").isNull(), F.col("total"))).over(Window.partitionBy())
    out = stacked.withColumn("silver_total", silver_total).where(F.col("table_name").isNotNull())
    return out.select(
        "table_name",
        F.col("total").alias("gold_total"),
        "silver_total",
        F.coalesce(F.col("total") == F.col("silver_total"), F.col("total").isNull() & F.col("silver_total").isNull()).alias("matches"),
    )


def overlap_counts(tagged: DataFrame, first: str, second: str, source: str = "source") -> DataFrame:
    """Distinct rows found only in ``first``, only in ``second``, or in both (NULL equals NULL)."""
    cols = [c for c in tagged.columns if c != source]
    s = F.col(source)
    per_row = tagged.groupBy(*cols).agg(
        F.max((s == first).cast("int")).alias("_a"), F.max((s == second).cast("int")).alias("_b")
    )
    a, b = F.col("_a") == 1, F.col("_b") == 1
    return per_row.agg(
        _count_if(a & ~b).alias("only_a"), _count_if(b & ~a).alias("only_b"), _count_if(a & b).alias("both")
    )


def _profile(df: DataFrame, keys: list[str], metrics: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    """One aggregate pass producing one row per (keys, column): ``metrics`` is [(column, [(name, agg)])]."""
    structs = [F.struct(F.lit(col).alias("column_name"), *[agg.alias(n) for n, agg in aggs]) for col, aggs in metrics]
    agg = df.groupBy(*keys).agg(F.array(*structs).alias("_m")) if keys else df.agg(F.array(*structs).alias("_m"))
    return agg.select(*keys, F.explode("_m").alias("_p")).select(*keys, "_p.*")


def null_profile(df: DataFrame, sources: Iterable[str] = (), source: str = "source") -> DataFrame:
    """Per source and column: rows, NULLs, and blanks (text that is empty or only U+0020 spaces).

    Each of ``sources`` has its rows also when it is empty, with counts of 0.
    """
    metrics = []
    for f in df.schema.fields:
        if f.name == source:
            continue
        c = F.col(f.name)
        blank = _count_if(F.trim(c) == "") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        metrics.append((f.name, [("row_count", F.count(F.lit(1))), ("null_count", _count_if(c.isNull())), ("blank_count", blank)]))
    found = _profile(df, [source], metrics)
    names = [(s, name) for s in sources for name, _ in metrics]
    if not names:
        return found
    every = df.sparkSession.createDataFrame(names, f"{source} string, column_name string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "null_count", "blank_count")]
    return every.join(found, [source, "column_name"], "full").select(source, "column_name", *counts)


def date_format_counts(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Rows per layout label their date text is read with (a format, ``calendar`` or ``unparsed``)."""
    return df.groupBy(date_layout(F.col(column)).alias("date_format")).agg(F.count(F.lit(1)).alias("row_count"))


# A run of ten or more digits, whatever stands next to it, may be a phone number.
PHONE_RUN_PATTERN = r"[0-9]{10,}"
# A SHA-256 digest may hold such a run by chance.
DIGEST_PATTERN = r"^[0-9a-f]{64}$"


def pii_exposure(df: DataFrame, digests: Iterable[str] = ("email_masked", "phone_masked")) -> DataFrame:
    """Per text column: values containing ``@`` and values containing a run of ten or more digits.

    In the columns ``digests`` a value that is wholly a SHA-256 digest counts as neither.
    """
    metrics = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.StringType):
            continue
        c = F.col(f.name)
        phone = c.rlike(PHONE_RUN_PATTERN)
        if f.name in digests:
            phone = phone & ~c.rlike(DIGEST_PATTERN)
        metrics.append((f.name, [("rows_with_email", _count_if(c.contains("@"))), ("rows_with_phone", _count_if(phone))]))
    return _profile(df, [], metrics)


def repeated_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys carried by two or more rows, with their row count and exact revenue total."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"), money_sum(F.col("revenue")).alias("total_revenue"))
    return counts.where(F.col("row_count") >= 2)


def header_issues(columns: Sequence[str], required: Iterable[str]) -> list[tuple[str, str]]:
    """(column, issue) for each header collision and each missing required column; reads no rows."""
    normalised = {normalize_name(c) for c in columns}
    collisions = [(norm, "header_collision") for _first, _second, norm in header_collisions(columns)]
    return collisions + [(c, "missing_column") for c in required if c not in normalised]


def schema_issues(spark: SparkSession, table: str, raw: DataFrame, declared: T.StructType,
                  required: Iterable[str]) -> DataFrame:
    """Problems of one raw table against its declared schema, one row per (column, issue).

    Header collisions and missing required columns come from the header alone
    (row_count 0); unreadable numbers and fractional whole numbers are counted
    in one pass over the table's numeric text columns.
    """
    meta = [(table, column, issue, 0) for column, issue in header_issues(raw.columns, required)]
    normalised = [normalize_name(c) for c in raw.columns]
    schema = "table_name string, column_name string, issue string, row_count bigint"
    out = spark.createDataFrame(meta, schema)

    seen: set[str] = set()
    metrics = []
    for raw_name, norm in zip(raw.columns, normalised):
        if norm in seen or norm not in declared.fieldNames():
            continue
        seen.add(norm)
        target = declared[norm].dataType
        source_type = raw.schema[raw_name].dataType
        if not isinstance(target, T.NumericType):
            continue
        c = F.col(f"`{raw_name}`")
        aggs = []
        if isinstance(source_type, T.StringType):
            unreadable = c.isNotNull() & (strip_whitespace(c) != "") & ~is_number_text(c)
            aggs.append(("unreadable_number", _count_if(unreadable)))
            if isinstance(target, T.IntegralType):
                aggs.append((f"fractional_{norm}", _count_if(is_fractional_text(c))))
        elif isinstance(source_type, T.FractionalType) and isinstance(target, T.IntegralType):
            aggs.append((f"fractional_{norm}", _count_if(~F.isnan(c) & (c != F.floor(c)))))
        for issue, agg in aggs:
            metrics.append((issue, norm, agg))
    if metrics:
        structs = [F.struct(F.lit(norm).alias("column_name"), F.lit(issue).alias("issue"), agg.cast("bigint").alias("row_count"))
                   for issue, norm, agg in metrics]
        counted = raw.agg(F.array(*structs).alias("_m")).select(F.explode("_m").alias("_p")).select("_p.*")
        counted = counted.where(F.col("row_count") > 0).select(F.lit(table).alias("table_name"), "*")
        out = out.unionByName(counted)
    return out


def ambiguous_date_counts(tagged: DataFrame, column: str = "transaction_date", landed: str = "loaded_at",
                          source: str = "source") -> DataFrame:
    """Per source and separator: dates that read as two different real dates, month first or day first.

    Counts how often each reading falls after the day the row landed, which a
    sale cannot: a feed whose month-first readings often land in the future
    writes its dates day first, and the month-first rule misdates its rows.
    """
    text = F.col(column)
    landed_day = F.to_date(F.col(landed))
    parts = []
    for sep in ("-", "/"):
        shape = f"^[0-9]{{2}}{sep}[0-9]{{2}}{sep}[0-9]{{4}}$"
        month_first = F.try_to_date(text, f"MM{sep}dd{sep}yyyy")
        day_first = F.try_to_date(text, f"dd{sep}MM{sep}yyyy")
        ambiguous = text.rlike(shape) & month_first.isNotNull() & day_first.isNotNull() & (month_first != day_first)
        rows = tagged.where(ambiguous)
        parts.append(
            rows.groupBy(source).agg(
                F.lit(sep).alias("separator"),
                F.count(F.lit(1)).alias("ambiguous_rows"),
                _count_if(month_first > landed_day).alias("month_first_after_landing"),
                _count_if(day_first > landed_day).alias("day_first_after_landing"),
            )
        )
    return parts[0].unionByName(parts[1])
