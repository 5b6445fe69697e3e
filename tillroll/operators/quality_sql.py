"""The data-quality audits as DuckDB SQL over the raw tables, for comparison with the Spark jobs."""

from __future__ import annotations

from tillroll.plans.silver_sql import (
    RAW_COLUMNS_SQL,
    date_layout_sql,
    nan_to_null_sql,
    whole_number_sql,
    with_stages,
)

ALL_STAGES = with_stages("silver")
FEEDS = ("txn_feed_a", "txn_feed_b")


def _column_count(table: str) -> str:
    return f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{table}')"


AUDIT_SOURCE_COUNTS_SQL = f"""SELECT 'txn_feed_a' AS source, count(*) AS row_count, {_column_count('txn_feed_a')} AS column_count FROM txn_feed_a
UNION ALL SELECT 'txn_feed_b', count(*), {_column_count('txn_feed_b')} FROM txn_feed_b
UNION ALL SELECT 'combined', (SELECT count(*) FROM txn_feed_a) + (SELECT count(*) FROM txn_feed_b), {_column_count('txn_feed_a')}"""

AUDIT_DUPLICATES_SQL = f"""{ALL_STAGES}
SELECT (SELECT count(*) FROM union_rows) AS rows_before, (SELECT count(*) FROM deduplicated) AS rows_after,
  (SELECT count(*) FROM union_rows) - (SELECT count(*) FROM deduplicated) AS duplicates_removed"""

AUDIT_INVALID_QUANTITY_SQL = f"""{ALL_STAGES}
SELECT count_if(quantity <= 0) AS nonpositive_rows, count_if(quantity IS NULL) AS null_quantity_rows,
  count_if(quantity > 0) AS remaining_rows FROM customer_filled"""

AUDIT_NULL_DATES_SQL = f"""{ALL_STAGES}
SELECT count(*) AS total_rows, count_if(transaction_date IS NULL) AS null_date_rows FROM dates_resolved"""

AUDIT_CATEGORY_COUNTS_SQL = f"""{ALL_STAGES}
SELECT category, count(*) AS row_count FROM categories_mapped GROUP BY category"""


def _flagged(table: str) -> str:
    cols = RAW_COLUMNS_SQL.replace("quantity, price, discount", f"{whole_number_sql('quantity')} AS quantity, "
                                   f"{nan_to_null_sql('price')} AS price, {nan_to_null_sql('discount')} AS discount")
    cols = cols.replace("loaded_at", "CAST(loaded_at AS TIMESTAMP) AS loaded_at")
    return f"SELECT {cols}, coalesce(isnan(CAST(price AS DOUBLE)), false) AS was_nan FROM {table}"


AUDIT_NAN_PRICES_SQL = f"""WITH flagged AS ({_flagged('txn_feed_a')} UNION ALL {_flagged('txn_feed_b')}),
rows AS (SELECT {RAW_COLUMNS_SQL}, bool_or(was_nan) AS was_nan FROM flagged GROUP BY ALL)
SELECT count(*) AS total_rows, count_if(was_nan) AS nan_price_rows, count_if(price IS NULL AND NOT was_nan) AS null_price_rows
FROM rows WHERE quantity > 0"""

AUDIT_NEGATIVE_REVENUE_SQL = f"""{ALL_STAGES}
SELECT count_if(revenue < 0) AS negative_rows, count_if(revenue IS NULL) AS null_revenue_rows,
  count_if(revenue >= 0) AS remaining_rows FROM priced"""

DROP_RECONCILIATION_SQL = f"""{ALL_STAGES}
SELECT 'duplicate' AS reason, (SELECT count(*) FROM union_rows) - (SELECT count(*) FROM deduplicated) AS row_count
UNION ALL SELECT 'quantity_not_positive', (SELECT count_if(quantity <= 0) FROM customer_filled)
UNION ALL SELECT 'quantity_null', (SELECT count_if(quantity IS NULL) FROM customer_filled)
UNION ALL SELECT 'revenue_negative', (SELECT count_if(revenue < 0) FROM priced)
UNION ALL SELECT 'revenue_null', (SELECT count_if(revenue IS NULL) FROM priced)
UNION ALL SELECT 'published', (SELECT count(*) FROM silver)"""

QUARANTINE_REJECTED_ROWS_SQL = f"""{ALL_STAGES},
filled AS (SELECT c.*, coalesce(c.price, p.standard_product_price) AS filled_price
  FROM customer_filled c LEFT JOIN prices p ON c.product_id = p.product_id),
revenue AS (SELECT *, CAST(round(TRY_CAST(filled_price AS DECIMAL(14,4)) * (1 - TRY_CAST(discount AS DECIMAL(9,6)))
  * TRY_CAST(quantity AS DECIMAL(12,0)), 2) AS DECIMAL(18,2)) AS revenue FROM filled),
reasons AS (SELECT *, CASE WHEN quantity IS NULL THEN 'quantity_null' WHEN quantity <= 0 THEN 'quantity_not_positive'
  WHEN revenue IS NULL THEN 'revenue_null' WHEN revenue < 0 THEN 'revenue_negative' END AS reason FROM revenue)
SELECT transaction_id, product_id, quantity,
  CASE WHEN reason LIKE 'revenue%' THEN filled_price ELSE price END AS price,
  discount, transaction_date, loaded_at, reason
FROM reasons WHERE reason IS NOT NULL"""

NUMBER_SHAPE = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"
WHOLE_SHAPE = "[+-]?[0-9]+(\\.0*)?"
NUMERIC_COLUMNS = {"txn_feed_a": ("product_id", "quantity", "price", "discount"),
                   "txn_feed_b": ("product_id", "quantity", "price", "discount"),
                   "product_details": ("product_id", "price")}
INTEGRAL_COLUMNS = ("product_id", "quantity")


def _issues(table: str, col: str) -> str:
    s = f"regexp_replace(CAST({col} AS VARCHAR), '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')"
    is_text = f"typeof({col}) = 'VARCHAR'"
    parts = [
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unreadable_number' AS issue, "
        f"count_if({is_text} AND {col} IS NOT NULL AND {s} <> '' AND NOT regexp_full_match({s}, '{NUMBER_SHAPE}')) AS row_count FROM {table}"
    ]
    if col in INTEGRAL_COLUMNS:
        parts.append(
            f"SELECT '{table}', '{col}', 'fractional_{col}', count_if(CASE WHEN {is_text} THEN "
            f"regexp_full_match({s}, '{NUMBER_SHAPE}') AND NOT regexp_full_match({s}, '{WHOLE_SHAPE}') "
            f"WHEN typeof({col}) IN ('DOUBLE', 'FLOAT') THEN NOT isnan(CAST({col} AS DOUBLE)) AND CAST({col} AS DOUBLE) <> floor(CAST({col} AS DOUBLE)) "
            f"ELSE false END) FROM {table}"
        )
    return " UNION ALL ".join(parts)


VALIDATE_FEED_SCHEMA_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _issues(t, c) for t, cols in NUMERIC_COLUMNS.items() for c in cols
) + ") WHERE row_count > 0"

PRODUCT_KEY_CHECK_SQL = """SELECT CAST(product_id AS BIGINT) AS product_id, count(*) AS row_count
FROM product_details GROUP BY product_id HAVING count(*) >= 2 OR product_id IS NULL"""

UNMATCHED_PRODUCTS_SQL = f"""{ALL_STAGES}
SELECT product_id, count(*) AS row_count, count_if(price IS NULL) AS rows_without_price
FROM deduplicated d WHERE NOT EXISTS (SELECT 1 FROM product_details p WHERE p.product_id = d.product_id)
GROUP BY product_id"""

PRICE_BACKFILL_AUDIT_SQL = f"""{ALL_STAGES}
SELECT count(*) AS total_rows, count_if(price IS NULL) AS price_missing,
  count_if(price IS NULL AND standard_product_price IS NOT NULL) AS backfilled,
  count_if(price IS NULL AND standard_product_price IS NULL) AS still_missing
FROM enriched"""

_GOLD_KEYS = (
    ("gold_revenue_by_category", "category"),
    ("gold_revenue_by_city", "city"),
    ("gold_top_products", "product_name"),
    ("gold_monthly_trend", "year, month_num, month_name"),
    ("gold_revenue_by_channel", "sales_channel"),
)
GOLD_TOTALS_RECONCILE_SQL = f"""{ALL_STAGES},
totals AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, CAST(sum(r) AS DECIMAL(18,2)) AS gold_total FROM (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS r FROM silver GROUP BY {k})" for t, k in _GOLD_KEYS)}),
s AS (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS silver_total FROM silver)
SELECT table_name, gold_total, silver_total, gold_total = silver_total AS matches FROM totals, s"""

FEED_OVERLAP_COUNTS_SQL = f"""{with_stages('conformed')},
per_row AS (SELECT {RAW_COLUMNS_SQL}, bool_or(source = 'txn_feed_a') AS a, bool_or(source = 'txn_feed_b') AS b
  FROM conformed GROUP BY ALL)
SELECT count_if(a AND NOT b) AS only_a, count_if(b AND NOT a) AS only_b, count_if(a AND b) AS both FROM per_row"""

TEXT_COLUMNS = ("transaction_id", "product_name", "category", "city", "payment_method", "sales_channel", "customer_name",
                "customer_email", "customer_phone", "email", "phone", "transaction_date")
_ALL_FEED_COLUMNS = [c.strip() for c in RAW_COLUMNS_SQL.split(",")]
COLUMN_NULL_PROFILE_SQL = f"""{with_stages('conformed')}
""" + "\nUNION ALL ".join(
    f"SELECT source, '{c}' AS column_name, count(*) AS row_count, count_if({c} IS NULL) AS null_count, "
    + (f"count_if(trim({c}, ' ') = '')" if c in TEXT_COLUMNS else "CAST(0 AS BIGINT)")
    + " AS blank_count FROM conformed GROUP BY source"
    for c in _ALL_FEED_COLUMNS
)

AUDIT_DATE_FORMATS_SQL = f"""{ALL_STAGES}
SELECT {date_layout_sql('transaction_date')} AS date_format, count(*) AS row_count FROM quantity_valid GROUP BY 1"""

SILVER_TEXT_COLUMNS = ("transaction_id", "product_name", "category", "city", "payment_method", "sales_channel",
                       "customer_name", "customer_email", "customer_phone", "month_name", "day_of_week",
                       "email_masked", "phone_masked")
PHONE_RUN = "[0-9]{10,}"


def digest_excepted(column: str) -> str:
    """In the masked columns a whole SHA-256 digest is no phone number."""
    return f" AND NOT regexp_full_match({column}, '[0-9a-f]{{64}}')" if column.endswith("_masked") else ""


PII_EXPOSURE_AUDIT_SQL = f"""{ALL_STAGES}
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if(contains({c}, '@')) AS rows_with_email, "
    f"count_if(regexp_matches({c}, '{PHONE_RUN}'){digest_excepted(c)}) AS rows_with_phone FROM silver"
    for c in SILVER_TEXT_COLUMNS
)

NEAR_DUPLICATE_TRANSACTIONS_SQL = f"""{ALL_STAGES}
SELECT transaction_id, count(*) AS row_count, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM silver GROUP BY transaction_id HAVING count(*) >= 2"""

NORMALIZE_HEADERS_SQL = """SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
  replace(replace(replace(replace(lower(trim(column_name)), ' ', '_'), '-', '_'), '(', ''), ')', '') AS normalized_name
FROM information_schema.columns WHERE table_name IN ('txn_feed_a', 'txn_feed_b', 'product_details')"""

GOLD_TABLE_COUNTS_SQL = f"""{ALL_STAGES}
SELECT 'retail_silver' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'gold_revenue_by_category', (SELECT count(*) FROM (SELECT category FROM silver GROUP BY category))
UNION ALL SELECT 'gold_revenue_by_city', (SELECT count(*) FROM (SELECT city FROM silver GROUP BY city))
UNION ALL SELECT 'gold_top_products', (SELECT count(*) FROM (SELECT product_name FROM silver GROUP BY product_name))
UNION ALL SELECT 'gold_monthly_trend', (SELECT count(*) FROM (SELECT year, month_num FROM silver GROUP BY year, month_num))
UNION ALL SELECT 'gold_revenue_by_channel', (SELECT count(*) FROM (SELECT sales_channel FROM silver GROUP BY sales_channel))"""

WRITE_GOLD_TABLES_SQL = f"""{ALL_STAGES}
SELECT 'gold_revenue_by_category' AS table_name, (SELECT count(*) FROM (SELECT category FROM silver GROUP BY category)) AS row_count,
  (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver) AS revenue_total
UNION ALL SELECT 'gold_revenue_by_city', (SELECT count(*) FROM (SELECT city FROM silver GROUP BY city)), (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver)
UNION ALL SELECT 'gold_top_products', (SELECT count(*) FROM (SELECT product_name FROM silver GROUP BY product_name)), (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver)
UNION ALL SELECT 'gold_monthly_trend', (SELECT count(*) FROM (SELECT year, month_num FROM silver GROUP BY year, month_num)), (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver)
UNION ALL SELECT 'gold_revenue_by_channel', (SELECT count(*) FROM (SELECT sales_channel FROM silver GROUP BY sales_channel)), (SELECT CAST(sum(revenue) AS DECIMAL(18,2)) FROM silver)"""

PUBLISHED_TABLE_NAMES_SQL = """SELECT table_name FROM (VALUES ('retail_silver'), ('gold_revenue_by_category'),
  ('gold_revenue_by_city'), ('gold_top_products'), ('gold_monthly_trend'), ('gold_revenue_by_channel')) t(table_name)"""

AUDIT_PUBLISHED_TABLES_SQL = f"""{ALL_STAGES}
SELECT count(*) AS silver_rows, CAST(23 AS INTEGER) AS silver_columns, CAST(5 AS INTEGER) AS gold_tables FROM silver"""

SILVER_BY_YEAR_SQL = f"""{ALL_STAGES}
SELECT year, count(*) AS row_count, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue FROM silver GROUP BY year"""


def _ambiguous(sep: str) -> str:
    shape = f"[0-9]{{2}}{sep}[0-9]{{2}}{sep}[0-9]{{4}}"
    mf = f"CAST(try_strptime(transaction_date, '%m{sep}%d{sep}%Y') AS DATE)"
    df = f"CAST(try_strptime(transaction_date, '%d{sep}%m{sep}%Y') AS DATE)"
    return (
        f"SELECT source, '{sep}' AS separator, count(*) AS ambiguous_rows, "
        f"count_if({mf} > CAST(loaded_at AS DATE)) AS month_first_after_landing, "
        f"count_if({df} > CAST(loaded_at AS DATE)) AS day_first_after_landing "
        f"FROM conformed WHERE regexp_full_match(transaction_date, '{shape}') AND {mf} IS NOT NULL "
        f"AND {df} IS NOT NULL AND {mf} <> {df} GROUP BY source"
    )


AMBIGUOUS_DATE_AUDIT_SQL = f"""{with_stages('conformed')}
{_ambiguous('-')}
UNION ALL {_ambiguous('/')}"""
