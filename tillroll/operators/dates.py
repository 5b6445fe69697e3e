"""Date operators: resolve the transaction date and derive calendar columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DATE_FORMATS
from tillroll.functions.dates import resolve_date_by_landing, resolve_date_column

DATE_PART_COLUMNS = ("year", "month_num", "month_name", "quarter", "day_of_week")


def resolve_date(df: DataFrame, column: str = "transaction_date", formats: Sequence[str] = DATE_FORMATS, landed: str | None = None) -> DataFrame:
    """Replace the date text in ``column`` with a date; rows whose text cannot be read keep a NULL.

    With the name of a landing time in ``landed``, it decides between two readings of a text.
    """
    if landed is not None:
        return df.withColumn(column, resolve_date_by_landing(F.col(column), F.col(landed), formats))
    return df.withColumn(column, resolve_date_column(F.col(column), formats))


def with_date_parts(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Add year, month_num, full month_name, quarter and full English day_of_week."""
    d = F.col(column)
    return df.withColumns(
        {
            "year": F.year(d),
            "month_num": F.month(d),
            "month_name": F.date_format(d, "MMMM"),
            "quarter": F.quarter(d),
            "day_of_week": F.date_format(d, "EEEE"),
        }
    )
