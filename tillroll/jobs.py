"""One entry point per published result.

Each job takes a SparkSession and the folder holding the input tables
(``txn_feed_a``, ``txn_feed_b`` and ``product_details`` as Parquet) and
returns a lazy DataFrame; nothing runs until the caller acts on it, except
jobs whose purpose is to write (publishing, export, streaming), which write
and then return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_CONFIG
from tillroll.functions.dates import parse_calendar_dump, parse_date
from tillroll.operators import quality, reports
from tillroll.operators.customers import customer_cohorts, customer_master, products_bought_together
from tillroll.operators.pricing import backfill, enrich, keep_nonnegative, with_revenue, with_standard_products
from tillroll.operators.spelling import city_spelling_groups
from tillroll.plans.silver import SilverStages, build_silver, classified_rows, latest_sales, price_flagged_rows, silver_last_sale_price, silver_stages, silver_with_contacts
from tillroll.sources.feeds import conform_feeds, conform_products, load_sources

# Column orders of the intermediate stages, as each is published.
RAW_COLUMNS = (
    "transaction_id", "product_id", "product_name", "category", "city", "payment_method", "sales_channel",
    "customer_name", "customer_email", "customer_phone", "email", "phone", "quantity", "price", "discount",
    "transaction_date", "loaded_at",
)
DATED_COLUMNS = RAW_COLUMNS + ("year", "month_num", "month_name", "quarter", "day_of_week")
MASKED_COLUMNS = tuple(c for c in DATED_COLUMNS if c not in ("email", "phone")) + ("email_masked", "phone_masked")
ENRICHED_COLUMNS = ("product_id",) + tuple(c for c in MASKED_COLUMNS if c != "product_id")


def stages(spark: SparkSession, folder: str) -> SilverStages:
    """Every silver-building stage over the tables in ``folder``."""
    src = load_sources(spark, folder)
    return silver_stages(src.feeds, src.products, DEFAULT_CONFIG)


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, pseudonymised, priced sale rows with exact revenue."""
    return stages(spark, folder).silver


def silver_standard_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with each product's standard name and category, so reports need not rely on labels as typed."""
    products = conform_products(load_sources(spark, folder).products)
    return with_standard_products(silver(spark, folder), products, DEFAULT_CONFIG.category_mapping)


def revenue_by_standard_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category as the product table defines it."""
    return reports.revenue_by_standard_category(silver_standard_products_job(spark, folder))


# ---- silver building, stage by stage ---------------------------------------------------------

def conform_feeds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds under normalised headers and the declared schema, tagged with their source."""
    return conform_feeds(load_sources(spark, folder).feeds)


def union_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both conformed feeds stacked by column name, repeats kept."""
    return stages(spark, folder).union


def drop_exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct row of the stacked feeds."""
    return stages(spark, folder).deduplicated


def fill_categorical_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing city, category, payment method and channel labels as 'Unknown'."""
    return stages(spark, folder).categorical_filled


def fill_customer_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing customer name and secondary contacts as 'Not Provided'."""
    return stages(spark, folder).customer_filled


def filter_valid_quantity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with a positive quantity."""
    return stages(spark, folder).quantity_valid


def standardize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text labels trimmed and title-cased."""
    return stages(spark, folder).standardized


def map_category_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Abbreviated categories expanded."""
    return stages(spark, folder).categories_mapped


def resolve_transaction_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction date text replaced by a date."""
    return stages(spark, folder).dates_resolved.select(*RAW_COLUMNS)


def date_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns derived from the transaction date."""
    return stages(spark, folder).date_parts.select(*DATED_COLUMNS)


def mask_pii_job(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and phone replaced by SHA-256 digests."""
    return stages(spark, folder).masked.select(*MASKED_COLUMNS)


def standard_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product table reduced to each product's standard price."""
    return stages(spark, folder).prices


def enrich_product_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with its product's standard price attached."""
    return stages(spark, folder).enriched.select(*ENRICHED_COLUMNS, "standard_product_price")


def backfill_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing sale prices filled from the standard price."""
    return stages(spark, folder).backfilled.select(*ENRICHED_COLUMNS)


def revenue_discounted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact revenue per sale line, discount applied."""
    return stages(spark, folder).priced.select(*ENRICHED_COLUMNS, "revenue")


def filter_nonnegative_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with revenue >= 0: the silver rows."""
    return silver(spark, folder)


def revenue_undiscounted_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built as if the feeds carried no discount column: revenue = price x quantity."""
    src = load_sources(spark, folder)
    feeds = {name: raw.drop("discount") for name, raw in src.feeds.items()}
    return silver_stages(feeds, src.products, DEFAULT_CONFIG).silver


def revenue_amount_discount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver for feeds whose discount is an amount off each unit: revenue = (price - discount) x quantity."""
    src = load_sources(spark, folder)
    return silver_stages(src.feeds, src.products, replace(DEFAULT_CONFIG, discount_kind="amount")).silver


def resolve_rekeyed_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with one row per sale, the copy that landed last."""
    src = load_sources(spark, folder)
    return latest_sales(src.feeds, src.products, DEFAULT_CONFIG)


def _date_texts(spark: SparkSession, folder: str) -> DataFrame:
    texts = conform_feeds(load_sources(spark, folder).feeds).select(F.col("transaction_date").alias("date_text"))
    return texts.where(F.col("date_text").isNotNull()).distinct()


def parse_dates_multi_format_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text with the date read by the first matching layout."""
    return _date_texts(spark, folder).select("date_text", parse_date(F.col("date_text")).alias("parsed_date"))


def parse_calendar_dump_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text with the date recovered from a stringified calendar."""
    return _date_texts(spark, folder).select("date_text", parse_calendar_dump(F.col("date_text")).alias("calendar_date"))


def normalize_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised header of every column of the three input tables."""
    from tillroll.operators.quality import header_report

    src = load_sources(spark, folder)
    tables = dict(src.feeds)
    tables["product_details"] = src.products
    return header_report(spark, tables)


def silver_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, pseudonymised, priced sale rows."""
    return silver(spark, folder)


# ---- gold reports ------------------------------------------------------------------------------

def gold_revenue_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and exact average order value per category, revenue first."""
    return reports.revenue_by_category(silver(spark, folder))


def gold_revenue_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and exact distinct customers per city, revenue first."""
    return reports.revenue_by_city(silver(spark, folder))


def gold_top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and revenue for every product name, revenue first; no cut-off."""
    return reports.product_sales(silver(spark, folder))


def gold_monthly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per calendar month, undated rows first as a NULL month."""
    return reports.monthly_trend(silver(spark, folder))


def gold_revenue_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per sales channel, revenue first."""
    return reports.revenue_by_channel(silver(spark, folder))


def kpi_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, transactions and average order value in one row."""
    return reports.kpi_summary(silver(spark, folder))


def kpis_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures for each transaction year, the NULL year for undated rows."""
    return reports.kpis_by_year(silver(spark, folder))


def channel_split_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per (year, sales channel)."""
    return reports.channel_split_by_year(silver(spark, folder))


def category_revenue_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue, transactions and average order value per calendar quarter."""
    return reports.category_revenue_by_quarter(silver(spark, folder))


def city_revenue_by_quarter_job(spark: SparkSession, folder: str) -> DataFrame:
    """City revenue, transactions and distinct customers per calendar quarter."""
    return reports.city_revenue_by_quarter(silver(spark, folder))


def category_product_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and transactions per (category, product name)."""
    return reports.category_product_revenue(silver(spark, folder))


def revenue_mom_pct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month revenue change in percent; a gap month gives NULL."""
    return reports.month_over_month(reports.monthly_trend(silver(spark, folder)))


def product_revenue_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every product name ranked by revenue, ties sharing a rank."""
    products = reports.product_sales(silver(spark, folder)).select("product_name", "total_revenue")
    return reports.rank_by(products, "total_revenue", "revenue_rank")


def channel_revenue_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's fraction of total revenue."""
    channels = reports.revenue_by_channel(silver(spark, folder)).select("sales_channel", "total_revenue")
    return reports.with_share(channels)


def category_revenue_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's fraction of total revenue."""
    categories = reports.revenue_by_category(silver(spark, folder)).select("category", "total_revenue")
    return reports.with_share(categories)


def top_10_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten product names with the most revenue, numbered 1 to 10."""
    return reports.top_n(reports.product_sales(silver(spark, folder)), "product_name", 10)


def top_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the most revenue, numbered 1 to 10."""
    return reports.top_n(reports.revenue_by_city(silver(spark, folder)), "city", 10)


def sample_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 silver rows by transaction id, landing time and date, with their date columns."""
    order = [F.col("transaction_id").asc(), F.col("loaded_at").asc(), F.col("transaction_date").asc_nulls_first()]
    cols = ["transaction_id", "transaction_date", "year", "month_name", "quarter", "day_of_week"]
    return reports.sample_rows(silver(spark, folder), cols, 20, order)


def ordered_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The display position of every row of every gold report, ties broken on the group key."""
    s = silver(spark, folder)
    gold = {
        "category": reports.revenue_by_category(s),
        "city": reports.revenue_by_city(s),
        "product": reports.product_sales(s),
        "channel": reports.revenue_by_channel(s),
        "month": reports.monthly_trend(s),
    }
    return reports.ordered_reports(gold)


# ---- data-quality audits -----------------------------------------------------------------------

def audit_source_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each feed and of their combination."""
    src = load_sources(spark, folder)
    tagged = conform_feeds(src.feeds)
    column_counts = {name: len(raw.columns) for name, raw in src.feeds.items()}
    combined = len([c for c in tagged.columns if c != "source"])
    return quality.source_counts(tagged, column_counts, combined)


def audit_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after exact de-duplication."""
    return quality.duplicate_counts(stages(spark, folder).union)


def audit_invalid_quantity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed for a zero, negative or missing quantity, and rows remaining."""
    return quality.quantity_counts(stages(spark, folder).customer_filled)


def audit_null_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose transaction date could not be read."""
    return quality.null_counts(stages(spark, folder).dates_resolved)


def audit_category_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category once abbreviations are expanded."""
    return quality.value_counts(stages(spark, folder).categories_mapped, "category")


def audit_nan_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows reaching the price back-fill with a NaN or a NULL raw price."""
    src = load_sources(spark, folder)
    return quality.missing_price_counts(price_flagged_rows(src.feeds, src.products, DEFAULT_CONFIG))


def audit_negative_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed for negative or missing revenue, and rows remaining."""
    return quality.revenue_counts(stages(spark, folder).priced)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    src = load_sources(spark, folder)
    return classified_rows(src.feeds, src.products, DEFAULT_CONFIG)


def drop_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row accounted for: published, or dropped with its reason."""
    return quality.drop_counts(_classified(spark, folder))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rows that do not reach silver, with the conformed values and the rejection reason."""
    rejected = classified.where(F.col("reason") != "published")
    # Repeats are kept as they occur in the de-duplicated rows: one row each.
    revenue_reject = F.col("reason").startswith("revenue_")
    return rejected.select(
        "transaction_id",
        "product_id",
        "quantity",
        F.when(revenue_reject, F.col("price")).otherwise(F.col("_raw.price")).alias("price"),
        "discount",
        F.col("_raw.transaction_date").alias("transaction_date"),
        "loaded_at",
        "reason",
    )


def quarantine_rejected_rows_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Write the rejected rows to the quarantine table and return it read back."""
    from tillroll.sources.tables import QUARANTINE_TABLE, publish

    return publish(spark, rejected_rows(_classified(spark, folder)), QUARANTINE_TABLE, database)


def validate_feed_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every input against its declared schema."""
    from tillroll.config import FEED_SCHEMA, PRODUCT_SCHEMA, REQUIRED_FEED_COLUMNS, REQUIRED_PRODUCT_COLUMNS

    src = load_sources(spark, folder)
    parts = [quality.schema_issues(spark, name, raw, FEED_SCHEMA, REQUIRED_FEED_COLUMNS) for name, raw in src.feeds.items()]
    parts.append(quality.schema_issues(spark, "product_details", src.products, PRODUCT_SCHEMA, REQUIRED_PRODUCT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_key_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids held by more than one product row."""
    return quality.product_key_counts(conform_products(load_sources(spark, folder).products))


def unmatched_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sold product ids the product table does not know."""
    src = load_sources(spark, folder)
    return quality.unmatched_products(stages(spark, folder).deduplicated, conform_products(src.products))


def price_backfill_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prices the product table filled and prices that stayed missing."""
    return quality.backfill_counts(stages(spark, folder).enriched)


def gold_totals_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each gold table's revenue total against silver's."""
    s = silver(spark, folder)
    gold = {
        "gold_revenue_by_category": (reports.revenue_by_category(s), "total_revenue"),
        "gold_revenue_by_city": (reports.revenue_by_city(s), "total_revenue"),
        "gold_top_products": (reports.product_sales(s), "total_revenue"),
        "gold_monthly_trend": (reports.monthly_trend(s), "monthly_revenue"),
        "gold_revenue_by_channel": (reports.revenue_by_channel(s), "total_revenue"),
    }
    return quality.totals_reconcile(gold, s)


def feed_overlap_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows in one feed only, the other only, or both."""
    src = load_sources(spark, folder)
    first, second = list(src.feeds)[:2]
    return quality.overlap_counts(conform_feeds(src.feeds), first, second)


def column_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of each conformed feed."""
    feeds = load_sources(spark, folder).feeds
    return quality.null_profile(conform_feeds(feeds), feeds)


def audit_date_formats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows by the layout their transaction date is read with."""
    return quality.date_format_counts(stages(spark, folder).quantity_valid)


def pii_exposure_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver text columns that still expose e-mail addresses or phone numbers."""
    return quality.pii_exposure(silver(spark, folder))


def near_duplicate_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids that keep more than one silver row."""
    return quality.repeated_keys(silver(spark, folder))


# ---- publishing --------------------------------------------------------------------------------

def own_database(job: str, folder: str, database: str | None) -> str:
    """The database a job publishes to: the one asked for, else one of its own for each source folder."""
    return database or f"retail_{job}_{hashlib.sha256(folder.encode()).hexdigest()[:10]}"


def write_silver_table_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish silver as ``retail_silver`` and return it read back."""
    from tillroll.config import SILVER_TABLE
    from tillroll.sources.tables import publish

    return publish(spark, silver(spark, folder), SILVER_TABLE, own_database("silver", folder, database))


def write_gold_tables_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish silver once and the gold tables computed from it; one row per table with its revenue total."""
    from tillroll.config import SILVER_TABLE
    from tillroll.plans.refresh import GOLD_REVENUE_COLUMN, gold_summary, gold_tables
    from tillroll.sources.tables import publish, write_table

    db = own_database("gold", folder, database)
    written = {}
    for name, gold in gold_tables(publish(spark, silver(spark, folder), SILVER_TABLE, db)).items():
        write_table(gold, name, db)
        written[name] = GOLD_REVENUE_COLUMN[name]
    return gold_summary(spark, db, written)


def export_silver_csv_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export silver as a CSV folder with a header and return the folder read back."""
    from tillroll.sources.tables import default_export_path, export_csv, read_csv_export

    src = load_sources(spark, folder)
    s = build_silver(src.feeds, src.products)
    target = path or default_export_path(spark, own_database("export", folder, None))
    export_csv(s, target)
    return read_csv_export(spark, target, s.schema)


def full_refresh_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """The scheduled end-to-end run; one row per published table with its row count."""
    from tillroll.plans.refresh import refresh
    from tillroll.sources.tables import DEFAULT_DATABASE

    return refresh(spark, load_sources(spark, folder), database or DEFAULT_DATABASE)


def list_published_tables_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Run a refresh, then list the tables it published."""
    from tillroll.plans.refresh import published_tables, refresh

    db = own_database("listing", folder, database)
    refresh(spark, load_sources(spark, folder), db).collect()
    return published_tables(spark, db)


def audit_published_tables_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Run a refresh, then report silver's size and the number of gold tables written."""
    from tillroll.config import SILVER_TABLE
    from tillroll.plans.refresh import refresh
    from tillroll.sources.tables import read_table

    db = own_database("audit", folder, database)
    counts = refresh(spark, load_sources(spark, folder), db).collect()
    gold = sum(1 for r in counts if r.table_name != SILVER_TABLE)
    saved = read_table(spark, SILVER_TABLE, db)
    return saved.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.lit(len(saved.columns)).cast("int").alias("silver_columns"),
        F.lit(gold).cast("int").alias("gold_tables"),
    )


# Checks over the published views; each returns one row (check_name, observed, expected, passed).
PUBLISHED_VIEW_CHECKS_SQL = """
SELECT 'category_total_equals_silver' AS check_name,
       CAST((SELECT SUM(total_revenue) FROM {gold_revenue_by_category}) AS STRING) AS observed,
       CAST((SELECT SUM(revenue) FROM {retail_silver}) AS STRING) AS expected
UNION ALL
SELECT 'city_total_equals_silver',
       CAST((SELECT SUM(total_revenue) FROM {gold_revenue_by_city}) AS STRING),
       CAST((SELECT SUM(revenue) FROM {retail_silver}) AS STRING)
UNION ALL
SELECT 'product_units_equal_silver',
       CAST((SELECT SUM(units_sold) FROM {gold_top_products}) AS STRING),
       CAST((SELECT SUM(quantity) FROM {retail_silver}) AS STRING)
UNION ALL
SELECT 'monthly_count_equals_silver',
       CAST((SELECT SUM(transaction_count) FROM {gold_monthly_trend}) AS STRING),
       CAST((SELECT COUNT(*) FROM {retail_silver}) AS STRING)
UNION ALL
SELECT 'no_negative_revenue',
       CAST((SELECT COUNT(*) FROM {retail_silver} WHERE revenue < 0 OR revenue IS NULL) AS STRING),
       '0'
UNION ALL
SELECT 'no_nonpositive_quantity',
       CAST((SELECT COUNT(*) FROM {retail_silver} WHERE quantity <= 0 OR quantity IS NULL) AS STRING),
       '0'
"""


def query_published_views_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Refresh, register the published tables as views and run the validation SQL over them."""
    from tillroll.plans.refresh import published_tables, refresh
    from tillroll.sources.tables import read_table

    db = own_database("views", folder, database)
    refresh(spark, load_sources(spark, folder), db).collect()
    names = [r.table_name for r in published_tables(spark, db).collect()]
    # Views of this one statement; other jobs of the session don't see them.
    checks = spark.sql(PUBLISHED_VIEW_CHECKS_SQL, **{n: read_table(spark, n, db) for n in names})
    return checks.withColumn("passed", F.col("observed") == F.col("expected"))


def write_silver_partitioned_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Publish silver partitioned by year; one row per year read back with rows and revenue."""
    from tillroll.sources.tables import PARTITIONED_SILVER_TABLE, read_table, write_table

    db = own_database("by_year", folder, database)
    write_table(silver(spark, folder), PARTITIONED_SILVER_TABLE, db, partition_by=("year",))
    saved = read_table(spark, PARTITIONED_SILVER_TABLE, db)
    return saved.groupBy("year").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("revenue").cast("decimal(18,2)").alias("total_revenue")
    )


# ---- estimates and models ----------------------------------------------------------------------

def approx_unique_customers_by_city_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per city, estimated with a fixed-memory sketch."""
    return reports.approx_customers_by_city(silver(spark, folder))


def impute_category_learned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted categories for sale lines whose category is missing."""
    from tillroll.operators.imputation import impute_category

    return impute_category(silver(spark, folder))


def incremental_drop_merge_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Apply every pending drop of the feeds in ``folder`` to incrementally maintained tables.

    By default the tables live in a database named after the source folder, so
    each source keeps its own record of applied drops and a rerun is a no-op.
    """
    from tillroll.plans.incremental import apply_drops

    return apply_drops(spark, load_sources(spark, folder), own_database("incremental", folder, database))


def payment_method_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, transactions and average order value per payment method."""
    return reports.revenue_by_payment_method(silver(spark, folder))


def landing_delay_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows by how many days after the sale they landed."""
    return reports.landing_delay_profile(silver(spark, folder))


def ambiguous_date_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ambiguous day-month dates per feed, and how often each reading lands after the row did."""
    return quality.ambiguous_date_counts(conform_feeds(load_sources(spark, folder).feeds))


def customer_repeat_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the share of pseudonymised customers who bought more than once."""
    return reports.repeat_customers_by_city(silver(spark, folder))


# ---- customers ---------------------------------------------------------------------------------

def customer_master_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer, recognised across differently spelled or missing contacts."""
    src = load_sources(spark, folder)
    return customer_master(silver_with_contacts(src.feeds, src.products, DEFAULT_CONFIG))


def monthly_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's revenue has moved since its closing run."""
    return reports.monthly_restatement(silver(spark, folder))


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by the month of their first purchase, and how many return in each later month."""
    return customer_cohorts(silver(spark, folder))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that at least 1 % of all customers have both bought."""
    return products_bought_together(silver(spark, folder))


# ---- other readings of the same sales ------------------------------------------------------------

def silver_dates_by_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with ambiguous dates read by when the sale landed."""
    src = load_sources(spark, folder)
    return silver_stages(src.feeds, src.products, replace(DEFAULT_CONFIG, landing_column="loaded_at")).silver


def silver_last_sale_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with missing prices taken from the product's last sale, and where each price is from."""
    src = load_sources(spark, folder)
    return silver_last_sale_price(src.feeds, src.products, DEFAULT_CONFIG)


def product_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value sold and returned per product."""
    s = stages(spark, folder)
    returned = s.deduplicated.where("quantity < 0").withColumn("quantity", -F.col("quantity"))
    returned = keep_nonnegative(with_revenue(backfill(enrich(returned, s.prices))))
    return reports.product_returns(s.silver, returned)


def silver_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What changes in silver if discounts are amounts instead of fractions, sale by sale."""
    return reports.table_changes(silver(spark, folder), revenue_amount_discount_job(spark, folder))


def city_spelling_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each city as written, with the spelling that stands for its group."""
    return city_spelling_groups(silver(spark, folder))


def drop_drift_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Each nightly drop's price level against that of the drops before it."""
    from tillroll.plans.drift import watch_drops

    return watch_drops(spark, load_sources(spark, folder), own_database("drift", folder, database))
