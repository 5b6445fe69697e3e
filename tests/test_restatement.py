"""Monthly revenue as the closing run saw it, against what later landings made of it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.dates import with_date_parts
from tillroll.operators.reports import monthly_restatement, monthly_trend_as_of


def _sales(spark):
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows = [
        (jan, dt.datetime(2024, 2, 1, 1, 0), D("10.00")),  # exactly at the closing run
        (jan, dt.datetime(2024, 2, 1, 1, 0, 1), D("5.00")),
        (jan, dt.datetime(2024, 2, 2, 1, 0), D("2.50")),
        (jan, None, D("1.00")),
        (feb, dt.datetime(2024, 5, 1, 1, 0), D("7.00")),
        (None, dt.datetime(2024, 2, 1, 1, 0), D("99.00")),
        (dt.date(2023, 12, 1), dt.datetime(2023, 12, 2, 1, 0), D("3.00")),
    ]
    return with_date_parts(spark.createDataFrame(rows, "transaction_date date, loaded_at timestamp, revenue decimal(18,2)"))


def test_sales_landing_with_the_closing_run_are_on_time(spark):
    got = [tuple(r) for r in monthly_restatement(_sales(spark)).collect()]
    assert got == [
        (2023, 12, D("3.00"), D("3.00"), D("0.00"), 0),
        (2024, 1, D("10.00"), D("18.50"), D("8.50"), 3),
        (2024, 2, D("0.00"), D("7.00"), D("7.00"), 1),
    ]


def test_trend_as_an_earlier_run_published_it(spark):
    got = monthly_trend_as_of(_sales(spark), F.lit("2024-02-01 01:00:00").cast("timestamp")).collect()
    assert [(r.year, r.monthly_revenue) for r in got] == [(None, D("99.00")), (2023, D("3.00")), (2024, D("10.00"))]


def test_current_revenue_is_that_of_the_monthly_trend(spark, odd_dir):
    trend = {(r.year, r.month_num): r.monthly_revenue for r in jobs.gold_monthly_trend_job(spark, odd_dir).collect() if r.year}
    rows = jobs.monthly_restatement_job(spark, odd_dir).collect()
    assert {(r.year, r.month_num): r.current_revenue for r in rows} == trend and all(r.restated_revenue >= 0 for r in rows)
