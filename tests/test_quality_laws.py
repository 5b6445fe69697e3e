"""Audit counts reconcile with each other and with the silver build, on plain and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll import jobs


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_drop_reasons_account_for_every_input_row(spark, folder):
    counts = {r.reason: r.row_count for r in jobs.drop_reconciliation_job(spark, folder).collect()}
    assert set(counts) == {"duplicate", "quantity_not_positive", "quantity_null", "revenue_negative", "revenue_null", "published"}
    assert sum(counts.values()) == jobs.union_sources_job(spark, folder).count()
    assert counts["published"] == jobs.silver(spark, folder).count()
    rejected = {r.reason: r["count"] for r in jobs.rejected_rows(jobs._classified(spark, folder)).groupBy("reason").count().collect()}
    assert all(rejected.get(k, 0) == v for k, v in counts.items() if k not in ("duplicate", "published"))


def test_quantity_and_revenue_counts_add_up(spark, folder):
    q = jobs.audit_invalid_quantity_job(spark, folder).first()
    assert q.nonpositive_rows + q.null_quantity_rows + q.remaining_rows == jobs.fill_customer_nulls_job(spark, folder).count()
    r = jobs.audit_negative_revenue_job(spark, folder).first()
    assert r.remaining_rows == jobs.silver(spark, folder).count()
    p = jobs.price_backfill_audit_job(spark, folder).first()
    assert p.backfilled + p.still_missing == p.price_missing
    assert p.still_missing == jobs.backfill_price_job(spark, folder).where(F.col("price").isNull()).count()


def test_unparsed_dates_equal_null_dates(spark, folder):
    formats = {r.date_format: r.row_count for r in jobs.audit_date_formats_job(spark, folder).collect()}
    assert formats.get("unparsed", 0) == jobs.audit_null_dates_job(spark, folder).first().null_date_rows


def test_overlap_sums_to_distinct_rows(spark, folder):
    o = jobs.feed_overlap_counts_job(spark, folder).first()
    assert o.only_a + o.only_b + o.both == jobs.drop_exact_duplicates_job(spark, folder).count()


def test_masked_columns_expose_nothing(spark, folder):
    exposure = {r.column_name: (r.rows_with_email, r.rows_with_phone) for r in jobs.pii_exposure_audit_job(spark, folder).collect()}
    assert exposure["email_masked"] == (0, 0) and exposure["phone_masked"] == (0, 0)
    assert "email" not in exposure and "phone" not in exposure


def test_gold_totals_match_silver(spark, folder):
    assert all(r.matches for r in jobs.gold_totals_reconcile_job(spark, folder).collect())


def test_silver_laws(spark, folder):
    s = jobs.silver(spark, folder)
    assert s.where((F.col("quantity") <= 0) | F.col("quantity").isNull()).count() == 0
    assert s.where((F.col("revenue") < 0) | F.col("revenue").isNull()).count() == 0
    again = jobs.silver(spark, folder)
    assert sorted(map(tuple, s.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_period_slices_equal_reports_on_the_slice(spark, small_dir):
    from tillroll.operators import reports

    s = jobs.silver(spark, small_dir)
    by_year = {r.year: tuple(r)[1:] for r in reports.kpis_by_year(s).collect()}
    assert by_year[2023] == tuple(reports.kpi_summary(reports.slice_period(s, year=2023)).first())
    split = {(r.sales_channel, r.total_revenue, r.transaction_count) for r in reports.channel_split_by_year(s).where(F.col("year") == 2024).collect()}
    assert split == {tuple(r) for r in reports.revenue_by_channel(reports.slice_period(s, year=2024)).collect()}
    quarter = {tuple(r)[1:] for r in reports.category_revenue_by_quarter(s).where(F.col("quarter") == 4).collect()}
    assert quarter == {tuple(r) for r in reports.revenue_by_category(reports.slice_period(s, quarter=4)).collect()}
    city_q = {tuple(r)[1:] for r in reports.city_revenue_by_quarter(s).where(F.col("quarter") == 1).collect()}
    assert city_q == {tuple(r) for r in reports.revenue_by_city(reports.slice_period(s, quarter=1)).collect()}
    per_pair = reports.category_product_revenue(s).groupBy("product_name").agg(F.sum("units_sold").alias("u"), F.sum("total_revenue").alias("t"))
    assert {(r.product_name, r.u, r.t) for r in per_pair.collect()} == {tuple(r) for r in reports.product_sales(s).collect()}
