"""The gold reports as DuckDB SQL over the raw tables, for comparison with the Spark jobs."""

from __future__ import annotations

from tillroll.plans.silver_sql import cents_ratio_sql, percent_change_sql, with_stages

SILVER = with_stages("silver")
MONEY_SUM = "CAST(sum(revenue) AS DECIMAL(18,2))"
AVG = cents_ratio_sql("sum(revenue)", "count(*)")


def _by(keys: str, extra: str = "") -> str:
    return f"""{SILVER}
SELECT {keys}, {MONEY_SUM} AS total_revenue, count(*) AS transaction_count{extra}
FROM silver GROUP BY {keys}"""


GOLD_REVENUE_BY_CATEGORY_SQL = _by("category", f", {AVG} AS avg_order_value")
GOLD_REVENUE_BY_CITY_SQL = _by("city", ", count(DISTINCT email_masked) AS unique_customers")
GOLD_REVENUE_BY_CHANNEL_SQL = _by("sales_channel")
GOLD_TOP_PRODUCTS_SQL = f"""{SILVER}
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units_sold, {MONEY_SUM} AS total_revenue
FROM silver GROUP BY product_name"""
MONTHLY_CTE = (
    f"monthly AS (SELECT year, month_num, month_name, {MONEY_SUM} AS monthly_revenue, count(*) AS transaction_count "
    "FROM silver GROUP BY year, month_num, month_name)"
)
GOLD_MONTHLY_TREND_SQL = f"{SILVER},\n{MONTHLY_CTE}\nSELECT * FROM monthly"
KPI_SUMMARY_SQL = f"""{SILVER}
SELECT {MONEY_SUM} AS total_revenue, count(*) AS total_transactions, {AVG} AS avg_order_value FROM silver"""
KPIS_BY_YEAR_SQL = _by("year", f", {AVG} AS avg_order_value")
CHANNEL_SPLIT_BY_YEAR_SQL = _by("year, sales_channel")
CATEGORY_REVENUE_BY_QUARTER_SQL = _by("quarter, category", f", {AVG} AS avg_order_value")
CITY_REVENUE_BY_QUARTER_SQL = _by("quarter, city", ", count(DISTINCT email_masked) AS unique_customers")
CATEGORY_PRODUCT_REVENUE_SQL = f"""{SILVER}
SELECT category, product_name, {MONEY_SUM} AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
  count(*) AS transaction_count
FROM silver GROUP BY category, product_name"""

REVENUE_MOM_PCT_SQL = f"""{SILVER},
{MONTHLY_CTE}
SELECT c.year, c.month_num, c.monthly_revenue, p.monthly_revenue AS prev_month_revenue,
  {percent_change_sql('c.monthly_revenue', 'p.monthly_revenue')} AS mom_pct
FROM monthly c LEFT JOIN monthly p ON c.year * 12 + c.month_num = p.year * 12 + p.month_num + 1
WHERE c.year IS NOT NULL"""

PRODUCTS_CTE = (
    f"products AS (SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units_sold, {MONEY_SUM} AS total_revenue "
    "FROM silver GROUP BY product_name)"
)
PRODUCT_REVENUE_RANK_SQL = f"""{SILVER},
{PRODUCTS_CTE}
SELECT product_name, total_revenue, CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM products"""


def _share(key: str) -> str:
    return f"""{SILVER},
g AS (SELECT {key}, {MONEY_SUM} AS total_revenue FROM silver GROUP BY {key})
SELECT {key}, total_revenue,
  CASE WHEN sum(total_revenue) OVER () = 0 THEN NULL
       ELSE CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM g"""


CHANNEL_REVENUE_SHARE_SQL = _share("sales_channel")
CATEGORY_REVENUE_SHARE_SQL = _share("category")

TOP_10_PRODUCTS_SQL = f"""{SILVER},
{PRODUCTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_name ASC NULLS LAST) AS INTEGER) AS position,
  product_name, units_sold, total_revenue
FROM products QUALIFY position <= 10"""

TOP_CITIES_SQL = f"""{SILVER},
cities AS (SELECT city, {MONEY_SUM} AS total_revenue, count(*) AS transaction_count,
  count(DISTINCT email_masked) AS unique_customers FROM silver GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, city ASC NULLS LAST) AS INTEGER) AS position,
  city, total_revenue, transaction_count, unique_customers
FROM cities QUALIFY position <= 10"""

SAMPLE_ROWS_SQL = f"""{SILVER}
SELECT transaction_id, transaction_date, year, month_name, quarter, day_of_week
FROM silver ORDER BY transaction_id, loaded_at, transaction_date NULLS FIRST LIMIT 20"""


def _ordered(report: str, key: str) -> str:
    return (
        f"SELECT '{report}' AS report, CAST({key} AS VARCHAR) AS group_key, "
        f"CAST(row_number() OVER (ORDER BY {MONEY_SUM} DESC, {key} ASC NULLS LAST) AS INTEGER) AS position "
        f"FROM silver GROUP BY {key}"
    )


ORDERED_REPORTS_SQL = f"""{SILVER}
{_ordered('category', 'category')}
UNION ALL {_ordered('city', 'city')}
UNION ALL {_ordered('product', 'product_name')}
UNION ALL {_ordered('channel', 'sales_channel')}
UNION ALL SELECT 'month', CASE WHEN year IS NULL THEN NULL ELSE printf('%04d-%02d', year, month_num) END,
  CAST(row_number() OVER (ORDER BY year ASC NULLS FIRST, month_num ASC NULLS FIRST) AS INTEGER)
  FROM silver GROUP BY year, month_num"""

PAYMENT_METHOD_SPLIT_SQL = _by("payment_method", f", {AVG} AS avg_order_value")

LANDING_DELAY_PROFILE_SQL = f"""{SILVER},
delays AS (SELECT *, date_diff('day', transaction_date, CAST(loaded_at AS DATE)) AS delay FROM silver)
SELECT CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'landed_before_sale' WHEN delay <= 1 THEN '0-1'
            WHEN delay <= 7 THEN '2-7' WHEN delay <= 30 THEN '8-30' WHEN delay <= 120 THEN '31-120' ELSE 'over_120' END AS delay_bucket,
  count(*) AS row_count, {MONEY_SUM} AS total_revenue, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays GROUP BY 1"""

CUSTOMER_REPEAT_RATE_SQL = f"""{SILVER},
per_customer AS (SELECT city, email_masked, count(*) AS lines FROM silver WHERE email_masked <> 'MASKED_NONE' GROUP BY city, email_masked)
SELECT city, count(*) AS customers, count_if(lines >= 2) AS repeat_customers,
  CAST(count_if(lines >= 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM per_customer GROUP BY city"""

# A month's closing run is at 01:00 on the first day of the next month.
MONTHLY_RESTATEMENT_SQL = f"""{SILVER},
dated AS (SELECT *, loaded_at <= date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 1 HOUR AS on_time
  FROM silver WHERE transaction_date IS NOT NULL),
months AS (SELECT year, month_num, coalesce(sum(revenue) FILTER (on_time), 0) AS seen, sum(revenue) AS now, count(*) FILTER (NOT on_time) AS late
  FROM dated GROUP BY year, month_num)
SELECT year, month_num, CAST(seen AS DECIMAL(18,2)) AS first_revenue, CAST(now AS DECIMAL(18,2)) AS current_revenue,
  CAST(now - seen AS DECIMAL(18,2)) AS restated_revenue, late AS late_transactions
FROM months"""
