"""Customer, product and comparison reports as DuckDB SQL over the raw tables, for comparison with the Spark jobs."""

from __future__ import annotations

from tillroll.plans.silver_sql import SILVER_STAGE_CTES, calendar_date_sql, parsed_date_sql, with_stages

SILVER = with_stages("silver")
KNOWN = "known AS (SELECT * FROM silver WHERE email_masked <> 'MASKED_NONE')"

CUSTOMER_COHORTS_SQL = f"""{SILVER},
{KNOWN},
lines AS (SELECT email_masked, CAST(date_trunc('month', transaction_date) AS DATE) AS m, revenue FROM known),
firsts AS (SELECT email_masked, min(m) AS c FROM lines GROUP BY 1),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY 1),
grid AS (SELECT c, n, CAST(unnest(generate_series(c, (SELECT max(m) FROM lines), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes WHERE c IS NOT NULL
  UNION ALL SELECT c, n, NULL FROM sizes WHERE c IS NULL),
spent AS (SELECT f.c, l.m, count(DISTINCT email_masked) AS active, sum(revenue) AS revenue FROM lines l JOIN firsts f USING (email_masked) GROUP BY 1, 2)
SELECT g.c AS cohort_month, g.m AS activity_month, g.n AS cohort_size, coalesce(s.active, 0) AS active_customers,
  CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM grid g LEFT JOIN spent s ON g.c IS NOT DISTINCT FROM s.c AND g.m IS NOT DISTINCT FROM s.m"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{SILVER},
{KNOWN},
bought AS (SELECT DISTINCT email_masked AS e, product_id AS p FROM known WHERE product_id IS NOT NULL),
total AS (SELECT count(DISTINCT e) AS n FROM bought),
single AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM bought x JOIN bought y ON x.e = y.e AND x.p < y.p GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, pairs.n AS customers_both, s.n AS customers_a, t.n AS customers_b,
  CAST(pairs.n AS DOUBLE) * total.n / (CAST(s.n AS DOUBLE) * t.n) AS lift
FROM pairs JOIN single s ON s.p = a JOIN single t ON t.p = b CROSS JOIN total WHERE pairs.n * 100 >= total.n"""

PRODUCT_RETURNS_SQL = f"""{SILVER},
returned AS (SELECT d.product_id, -d.quantity AS units, CAST(round(TRY_CAST(coalesce(d.price, p.standard_product_price) AS DECIMAL(14,4))
    * (1 - TRY_CAST(discount AS DECIMAL(9,6))) * TRY_CAST(-d.quantity AS DECIMAL(12,0)), 2) AS DECIMAL(18,2)) AS value
  FROM deduplicated d LEFT JOIN prices p USING (product_id) WHERE d.quantity < 0),
moves AS (SELECT product_id, quantity AS sold, revenue, 0 AS back, 0 AS value FROM silver
  UNION ALL SELECT product_id, 0, 0, units, value FROM returned WHERE value >= 0)
SELECT product_id, CAST(sum(sold) AS BIGINT) AS units_sold, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(back) AS BIGINT) AS units_returned, CAST(sum(value) AS DECIMAL(18,2)) AS returned_value,
  CASE WHEN sum(sold) <> 0 THEN CAST(sum(back) AS DOUBLE) / CAST(sum(sold) AS DOUBLE) END AS return_rate
FROM moves GROUP BY product_id"""


def _dates_by_landing(name: str, body: str) -> tuple[str, str]:
    if name != "dates_resolved":
        return name, body
    text = "transaction_date"
    readings = " UNION ALL ".join(
        f"SELECT CASE WHEN regexp_full_match({text}, '{shape}') THEN CAST(try_strptime({text}, '{fmt}') AS DATE) END AS d"
        for shape, fmt in (("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"), ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"), ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"), ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"))
    )
    landed = f"(SELECT max(d) FROM ({readings}) WHERE d <= CAST(loaded_at AS DATE))"
    return name, f"SELECT * REPLACE (coalesce({landed}, {parsed_date_sql(text)}, {calendar_date_sql(text)}) AS transaction_date) FROM categories_mapped"


SILVER_DATES_BY_LANDING_SQL = f"{with_stages('silver', tuple(_dates_by_landing(*s) for s in SILVER_STAGE_CTES))}\nSELECT * FROM silver"

SILVER_LAST_SALE_PRICE_SQL = f"""{with_stages('enriched')},
days AS (SELECT product_id AS p, transaction_date AS d, min(price) AS last_price FROM masked WHERE price > 0 AND transaction_date IS NOT NULL GROUP BY 1, 2),
looked_up AS (SELECT e.*, last_price FROM enriched e ASOF LEFT JOIN days ON e.product_id = p AND e.transaction_date > d),
filled AS (SELECT * EXCLUDE (standard_product_price, last_price) REPLACE (coalesce(price, last_price, standard_product_price) AS price),
    CASE WHEN price IS NOT NULL THEN 'sale' WHEN last_price IS NOT NULL THEN 'last_sale' ELSE 'product_table' END AS price_source FROM looked_up),
priced AS (SELECT *, CAST(round(TRY_CAST(price AS DECIMAL(14,4)) * (1 - TRY_CAST(discount AS DECIMAL(9,6))) * TRY_CAST(quantity AS DECIMAL(12,0)), 2) AS DECIMAL(18,2)) AS revenue FROM filled)
SELECT product_id, transaction_id, product_name, category, city, payment_method, sales_channel, customer_name, customer_email, customer_phone, quantity, price,
  discount, loaded_at, transaction_date, year, month_num, month_name, quarter, day_of_week, email_masked, phone_masked, revenue, price_source
FROM priced WHERE revenue >= 0"""
