"""Row-level cleaning operators: headers, schema, stacking, de-duplication, fills, text.

Each operator is a lazy ``DataFrame -> DataFrame`` function, so a pipeline of
them is one logical plan that Catalyst optimises as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.checkpoints import has_checkpoint_dir, settled
from tillroll.functions.numbers import parse_number_text, parse_whole_number
from tillroll.functions.text import title_case


class HeaderCollisionError(ValueError):
    """Two raw headers of one table normalise to the same column name."""


def normalize_name(name: str) -> str:
    """Strip, lower-case, turn each space or ``-`` into ``_`` and delete ``(`` and ``)``.

    Runs of ``_`` are kept, so ``A - B`` becomes ``a___b``.
    """
    return name.strip().lower().replace(" ", "_").replace("-", "_").replace("(", "").replace(")", "")


def header_collisions(names: Iterable[str]) -> list[tuple[str, str, str]]:
    """Pairs of raw names that normalise alike, as ``(first, second, normalised)``."""
    seen: dict[str, str] = {}
    clashes = []
    for raw in names:
        norm = normalize_name(raw)
        if norm in seen:
            clashes.append((seen[norm], raw, norm))
        else:
            seen[norm] = raw
    return clashes


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; two names that collide are an error."""
    clashes = header_collisions(df.columns)
    if clashes:
        first, second, norm = clashes[0]
        raise HeaderCollisionError(f"headers {first!r} and {second!r} both normalise to {norm!r}")
    return df.toDF(*[normalize_name(c) for c in df.columns])


def _conform_column(c: Column, raw: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.DoubleType | T.FloatType):
        value = parse_number_text(c) if isinstance(raw, T.StringType) else c.cast(target)
        return F.nanvl(value, F.lit(None).cast(target))
    if raw == target:
        return c
    if isinstance(target, T.IntegralType):
        if isinstance(raw, T.StringType):
            return parse_whole_number(c).try_cast(target)
        if isinstance(raw, T.FractionalType):
            # A fractional value in a whole-number column is not truncated.
            return F.when(c == F.floor(c), c.try_cast(target))
        return c.try_cast(target)
    if isinstance(target, T.StringType):
        return c.cast(target)
    return c.try_cast(target)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns of ``df`` to ``schema``, in the schema's order.

    Numeric text is parsed as a decimal number (``'3.0'`` is 3, ``'2.5'`` in a
    whole-number column is NULL, never truncated), NaN becomes NULL and
    unreadable values become NULL instead of raising. Declared columns that are
    absent are skipped; undeclared columns pass through after the declared ones.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    declared = [f for f in schema.fields if f.name in present]
    extras = [c for c in df.columns if c not in schema.fieldNames()]
    cols = [_conform_column(F.col(f.name), present[f.name], f.dataType).alias(f.name) for f in declared]
    return df.select(*cols, *extras)


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL matched by column name; a column missing from one input is an error."""
    if not frames:
        raise ValueError("union_sources needs at least one DataFrame")
    return reduce(lambda left, right: left.unionByName(right), frames)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set equal in every column (NULL equals NULL).

    Spark combines copies inside each map task before the shuffle, so even a
    group of copies holding a large share of all rows sends at most one row per
    task across the network.
    """
    return df.dropDuplicates()


def drop_scattered_duplicates(df: DataFrame, max_repeated: int = 10_000_000) -> DataFrame:
    """The rows of :func:`drop_exact_duplicates`, for large tables in which few rows have copies.

    Rows are first counted by a hash, the only thing that all of them send
    across the network. A row whose hash occurs once has no copy and stays in
    its task; the others are compared in full. With more than ``max_repeated``
    repeated hashes, or without a shared ``spark.checkpoint.dir`` to keep them
    in, all rows are compared in full.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return drop_exact_duplicates(df)
    own = F.xxhash64(*df.columns)
    repeated = settled(df.select(own.alias("_hash")).groupBy("_hash").agg(F.count("*").alias("_rows")).where("_rows > 1").select("_hash"))
    if repeated.count() > max_repeated:
        return drop_exact_duplicates(df)
    hashed, repeated = df.withColumn("_hash", own), F.broadcast(repeated)
    single = hashed.join(repeated, "_hash", "left_anti").select(df.columns)
    return single.union(drop_exact_duplicates(hashed.join(repeated, "_hash", "left_semi").select(df.columns)))


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}


def fill_missing(df: DataFrame, columns: Iterable[str], value: str) -> DataFrame:
    """Replace NULL with ``value`` in the given text columns; absent columns are skipped.

    Empty and blank strings are values, not NULLs, and stay.
    """
    present = [c for c in columns if c in _string_columns(df)]
    if not present:
        return df
    return df.fillna(value, subset=present)


def keep_positive(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Keep rows whose ``column`` is > 0; zero, negative, NaN and NULL go. No-op if absent."""
    if column not in df.columns:
        return df
    c = F.col(column)
    cond = c > 0
    if isinstance(df.schema[column].dataType, T.FractionalType):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def standardize_text(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Trim spaces and title-case every text column not in ``exclude``."""
    skip = set(exclude)
    targets = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    if not targets:
        return df
    return df.withColumns({c: title_case(F.col(c)) for c in targets})


def map_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of ``column`` found in ``mapping`` (exact, case-sensitive)."""
    if column not in df.columns or not mapping:
        return df
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new)))
    return df.withColumn(column, expr.otherwise(c))


def latest_by_key(df: DataFrame, key: str = "transaction_id", order: str = "loaded_at", tie: Column | None = None) -> DataFrame:
    """One whole row for each ``key``: the one with the latest ``order``, and of several the one with the largest ``tie``, by default a hash of the row."""
    row = F.struct(*df.columns)
    tie = F.xxhash64(*df.columns) if tie is None else tie
    return df.groupBy(F.col(key).alias("of_key")).agg(F.max_by(row, F.struct(F.col(order), tie)).alias("row")).select("row.*")
