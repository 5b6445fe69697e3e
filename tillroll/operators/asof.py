"""Last known values: what was true just before a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(points: DataFrame, values: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """For each distinct (key, day) of ``points``, the ``value`` of the latest earlier day in ``values``.

    ``values`` has one row for each key and day. Points without an earlier value
    are left out, as are NULL keys and days. Days are looked up month by month,
    and each month then takes over the last value of the months before it, so no
    task orders the whole history of a key.
    """
    month = F.trunc(F.col(day), "month")
    both = points.select(key, day, F.lit(None).cast(values.schema[value].dataType).alias(value), F.lit(True).alias("_asked")).distinct()
    both = both.unionByName(values.select(key, day, value, F.lit(False).alias("_asked"))).where(F.col(key).isNotNull() & F.col(day).isNotNull())
    both = both.withColumn("_month", month)
    # Points come before the values of their own day, which therefore don't count.
    in_month = Window.partitionBy(key, "_month").orderBy(F.col(day), F.desc("_asked")).rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_near", F.last(value, ignorenulls=True).over(in_month))
    ends = both.groupBy(key, "_month").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(day))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, "_month", F.last("_end", ignorenulls=True).over(earlier).alias("_far"))
    out = found.where("_asked").join(ends, [key, "_month"]).select(key, day, F.coalesce("_near", "_far").alias(value))
    return out.where(F.col(value).isNotNull())
