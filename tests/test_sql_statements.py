"""Every query with a SQL statement of its rules gives the same rows as DuckDB running that SQL.

Run over the smallest tables and over the odd copy (NULLs, repeated rows and
repeated keys), so each cleaning rule meets its dirty cases.
"""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tillroll import jobs
from tillroll.operators import further_sql as X
from tillroll.operators import quality_sql as Q
from tillroll.operators import reports_sql as R
from tillroll.plans import silver_sql as S

CASES = {
    "conform_feeds": (jobs.conform_feeds_job, S.CONFORMED_FEEDS_SQL),
    "union_sources": (jobs.union_sources_job, S.UNION_SOURCES_SQL),
    "drop_exact_duplicates": (jobs.drop_exact_duplicates_job, S.DEDUPLICATED_ROWS_SQL),
    "fill_categorical_nulls": (jobs.fill_categorical_nulls_job, S.CATEGORICAL_FILLED_SQL),
    "fill_customer_nulls": (jobs.fill_customer_nulls_job, S.CUSTOMER_FILLED_SQL),
    "filter_valid_quantity": (jobs.filter_valid_quantity_job, S.QUANTITY_VALID_SQL),
    "standardize_text": (jobs.standardize_text_job, S.STANDARDIZED_SQL),
    "map_category_values": (jobs.map_category_values_job, S.CATEGORIES_MAPPED_SQL),
    "parse_dates_multi_format": (jobs.parse_dates_multi_format_job, S.PARSED_DATE_TEXTS_SQL),
    "parse_calendar_dump": (jobs.parse_calendar_dump_job, S.CALENDAR_DATE_TEXTS_SQL),
    "resolve_transaction_date": (jobs.resolve_transaction_date_job, S.DATES_RESOLVED_SQL),
    "date_dimensions": (jobs.date_dimensions_job, S.DATE_PARTS_SQL),
    "mask_pii": (jobs.mask_pii_job, S.MASKED_SQL),
    "standard_prices": (jobs.standard_prices_job, S.STANDARD_PRICES_SQL),
    "enrich_product_dim": (jobs.enrich_product_dim_job, S.ENRICHED_SQL),
    "backfill_price": (jobs.backfill_price_job, S.BACKFILLED_SQL),
    "revenue_discounted": (jobs.revenue_discounted_job, S.PRICED_SQL),
    "revenue_undiscounted": (jobs.revenue_undiscounted_job, S.UNDISCOUNTED_SILVER_SQL),
    "silver_build": (jobs.silver_build_job, S.SILVER_ROWS_SQL),
    "normalize_headers": (jobs.normalize_headers_job, Q.NORMALIZE_HEADERS_SQL),
    "gold_revenue_by_category": (jobs.gold_revenue_by_category_job, R.GOLD_REVENUE_BY_CATEGORY_SQL),
    "gold_revenue_by_city": (jobs.gold_revenue_by_city_job, R.GOLD_REVENUE_BY_CITY_SQL),
    "gold_top_products": (jobs.gold_top_products_job, R.GOLD_TOP_PRODUCTS_SQL),
    "gold_monthly_trend": (jobs.gold_monthly_trend_job, R.GOLD_MONTHLY_TREND_SQL),
    "gold_revenue_by_channel": (jobs.gold_revenue_by_channel_job, R.GOLD_REVENUE_BY_CHANNEL_SQL),
    "kpi_summary": (jobs.kpi_summary_job, R.KPI_SUMMARY_SQL),
    "kpis_by_year": (jobs.kpis_by_year_job, R.KPIS_BY_YEAR_SQL),
    "channel_split_by_year": (jobs.channel_split_by_year_job, R.CHANNEL_SPLIT_BY_YEAR_SQL),
    "category_revenue_by_quarter": (jobs.category_revenue_by_quarter_job, R.CATEGORY_REVENUE_BY_QUARTER_SQL),
    "city_revenue_by_quarter": (jobs.city_revenue_by_quarter_job, R.CITY_REVENUE_BY_QUARTER_SQL),
    "category_product_revenue": (jobs.category_product_revenue_job, R.CATEGORY_PRODUCT_REVENUE_SQL),
    "revenue_mom_pct": (jobs.revenue_mom_pct_job, R.REVENUE_MOM_PCT_SQL),
    "product_revenue_rank": (jobs.product_revenue_rank_job, R.PRODUCT_REVENUE_RANK_SQL),
    "channel_revenue_share": (jobs.channel_revenue_share_job, R.CHANNEL_REVENUE_SHARE_SQL),
    "category_revenue_share": (jobs.category_revenue_share_job, R.CATEGORY_REVENUE_SHARE_SQL),
    "ordered_reports": (jobs.ordered_reports_job, R.ORDERED_REPORTS_SQL),
    "top_10_products": (jobs.top_10_products_job, R.TOP_10_PRODUCTS_SQL),
    "top_cities": (jobs.top_cities_job, R.TOP_CITIES_SQL),
    "sample_rows": (jobs.sample_rows_job, R.SAMPLE_ROWS_SQL),
    "audit_source_counts": (jobs.audit_source_counts_job, Q.AUDIT_SOURCE_COUNTS_SQL),
    "audit_duplicates": (jobs.audit_duplicates_job, Q.AUDIT_DUPLICATES_SQL),
    "audit_invalid_quantity": (jobs.audit_invalid_quantity_job, Q.AUDIT_INVALID_QUANTITY_SQL),
    "audit_null_dates": (jobs.audit_null_dates_job, Q.AUDIT_NULL_DATES_SQL),
    "audit_category_counts": (jobs.audit_category_counts_job, Q.AUDIT_CATEGORY_COUNTS_SQL),
    "audit_nan_prices": (jobs.audit_nan_prices_job, Q.AUDIT_NAN_PRICES_SQL),
    "audit_negative_revenue": (jobs.audit_negative_revenue_job, Q.AUDIT_NEGATIVE_REVENUE_SQL),
    "drop_reconciliation": (jobs.drop_reconciliation_job, Q.DROP_RECONCILIATION_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows_job, Q.QUARANTINE_REJECTED_ROWS_SQL),
    "validate_feed_schema": (jobs.validate_feed_schema_job, Q.VALIDATE_FEED_SCHEMA_SQL),
    "product_key_check": (jobs.product_key_check_job, Q.PRODUCT_KEY_CHECK_SQL),
    "unmatched_products": (jobs.unmatched_products_job, Q.UNMATCHED_PRODUCTS_SQL),
    "price_backfill_audit": (jobs.price_backfill_audit_job, Q.PRICE_BACKFILL_AUDIT_SQL),
    "gold_totals_reconcile": (jobs.gold_totals_reconcile_job, Q.GOLD_TOTALS_RECONCILE_SQL),
    "feed_overlap_counts": (jobs.feed_overlap_counts_job, Q.FEED_OVERLAP_COUNTS_SQL),
    "column_null_profile": (jobs.column_null_profile_job, Q.COLUMN_NULL_PROFILE_SQL),
    "audit_date_formats": (jobs.audit_date_formats_job, Q.AUDIT_DATE_FORMATS_SQL),
    "pii_exposure_audit": (jobs.pii_exposure_audit_job, Q.PII_EXPOSURE_AUDIT_SQL),
    "near_duplicate_transactions": (jobs.near_duplicate_transactions_job, Q.NEAR_DUPLICATE_TRANSACTIONS_SQL),
    "payment_method_split": (jobs.payment_method_split_job, R.PAYMENT_METHOD_SPLIT_SQL),
    "landing_delay_profile": (jobs.landing_delay_profile_job, R.LANDING_DELAY_PROFILE_SQL),
    "ambiguous_date_audit": (jobs.ambiguous_date_audit_job, Q.AMBIGUOUS_DATE_AUDIT_SQL),
    "customer_cohorts": (jobs.customer_cohorts_job, X.CUSTOMER_COHORTS_SQL),
    "products_bought_together": (jobs.products_bought_together_job, X.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_returns": (jobs.product_returns_job, X.PRODUCT_RETURNS_SQL),
    "silver_dates_by_landing": (jobs.silver_dates_by_landing_job, X.SILVER_DATES_BY_LANDING_SQL),
    "silver_last_sale_price": (jobs.silver_last_sale_price_job, X.SILVER_LAST_SALE_PRICE_SQL),
    "monthly_restatement": (jobs.monthly_restatement_job, R.MONTHLY_RESTATEMENT_SQL),
    "customer_repeat_rate": (jobs.customer_repeat_rate_job, R.CUSTOMER_REPEAT_RATE_SQL),
}

PUBLISHING = {
    "write_silver_table": (jobs.write_silver_table_job, S.SILVER_ROWS_SQL),
    "write_gold_tables": (jobs.write_gold_tables_job, Q.WRITE_GOLD_TABLES_SQL),
    "export_silver_csv": (jobs.export_silver_csv_job, S.SILVER_ROWS_SQL),
    "full_refresh": (jobs.full_refresh_job, Q.GOLD_TABLE_COUNTS_SQL),
    "list_published_tables": (jobs.list_published_tables_job, Q.PUBLISHED_TABLE_NAMES_SQL),
    "audit_published_tables": (jobs.audit_published_tables_job, Q.AUDIT_PUBLISHED_TABLES_SQL),
    "write_silver_partitioned": (jobs.write_silver_partitioned_job, Q.SILVER_BY_YEAR_SQL),
    "incremental_drop_merge": (jobs.incremental_drop_merge_job, S.SILVER_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", sorted(PUBLISHING))
def test_published_results_match_sql(spark, small_dir, name):
    job, sql = PUBLISHING[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)
