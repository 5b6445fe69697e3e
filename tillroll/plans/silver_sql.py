"""The silver build as DuckDB SQL over the raw tables, a second statement of its rules.

Tests run these queries with DuckDB over the same Parquet tables (as views
named ``txn_feed_a``, ``txn_feed_b`` and ``product_details``) and compare the
rows with the Spark jobs. The SQL spells each rule out independently of the
Spark expressions: title case is built from ``string_split``, dates are parsed
with ``strptime`` behind the same layout patterns, and averages are computed in
integer cents.
"""

from __future__ import annotations


def title_case_sql(col: str) -> str:
    """Trim spaces, lower-case, upper-case the first character of each space-separated word."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower(trim({col}, ' ')), ' '), lambda w: concat(upper(left(w, 1)), substr(w, 2))), ' ') END"
    )


def mask_sql(col: str) -> str:
    """SHA-256 of the trimmed, lower-cased contact; the sentinel for missing values."""
    return (
        f"CASE WHEN {col} IS NULL OR trim({col}, ' ') = '' OR lower(trim({col}, ' ')) = 'not provided' "
        f"THEN 'MASKED_NONE' ELSE sha256(lower(trim({col}, ' '))) END"
    )


def whole_number_sql(col: str) -> str:
    """Text or number to BIGINT when it is a whole decimal number, else NULL."""
    s = f"regexp_replace(CAST({col} AS VARCHAR), '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def nan_to_null_sql(col: str) -> str:
    return f"CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END"


# Date layouts in the order they are tried, as strptime formats with their shape.
DATE_LAYOUTS_SQL = (
    ("MM-dd-yyyy", "%m-%d-%Y", "[0-9]{2}-[0-9]{2}-[0-9]{4}"),
    ("dd-MM-yyyy", "%d-%m-%Y", "[0-9]{2}-[0-9]{2}-[0-9]{4}"),
    ("yyyy-MM-dd", "%Y-%m-%d", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("MM/dd/yyyy", "%m/%d/%Y", "[0-9]{2}/[0-9]{2}/[0-9]{4}"),
    ("dd/MM/yyyy", "%d/%m/%Y", "[0-9]{2}/[0-9]{2}/[0-9]{4}"),
)


def layout_date_sql(col: str, fmt: str, shape: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{shape}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE) END"


def parsed_date_sql(col: str) -> str:
    return "coalesce(" + ", ".join(layout_date_sql(col, f, s) for _, f, s in DATE_LAYOUTS_SQL) + ")"


def calendar_field_sql(col: str, name: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '\\b{name}=([^,\\]]*)', 1) AS INTEGER)"


def calendar_date_sql(col: str) -> str:
    y = calendar_field_sql(col, "YEAR")
    m = calendar_field_sql(col, "MONTH")
    d = calendar_field_sql(col, "DAY_OF_MONTH")
    return f"TRY_CAST(printf('%04d-%02d-%02d', {y}, {m} + 1, {d}) AS DATE)"


def date_layout_sql(col: str) -> str:
    """Label of the layout a date text is read with."""
    whens = " ".join(f"WHEN {layout_date_sql(col, f, s)} IS NOT NULL THEN '{label}'" for label, f, s in DATE_LAYOUTS_SQL)
    return f"CASE {whens} WHEN {calendar_date_sql(col)} IS NOT NULL THEN 'calendar' ELSE 'unparsed' END"


def cents_ratio_sql(money: str, count: str) -> str:
    """money / count to 2 places, half away from zero, in integer cents."""
    cents = f"CAST(({money}) * 100 AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    q = f"(2 * abs({cents}) + abs({n})) // (2 * abs({n}))"
    signed = f"CASE WHEN ({cents} < 0) <> ({n} < 0) THEN -{q} ELSE {q} END"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) END"


def percent_change_sql(current: str, previous: str) -> str:
    """100 x (current - previous) / previous to 2 places, in integer hundredths of a percent."""
    num = f"CAST((({current}) - ({previous})) * 100 AS HUGEINT) * 10000"
    den = f"CAST(({previous}) * 100 AS HUGEINT)"
    q = f"(2 * abs({num}) + abs({den})) // (2 * abs({den}))"
    signed = f"CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{q} ELSE {q} END"
    return f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) END"


RAW_COLUMNS_SQL = (
    "transaction_id, product_id, product_name, category, city, payment_method, sales_channel, customer_name, "
    "customer_email, customer_phone, email, phone, quantity, price, discount, transaction_date, loaded_at"
)


def _conformed_select(table: str) -> str:
    return f"""SELECT '{table}' AS source,
    CAST(transaction_id AS VARCHAR) AS transaction_id,
    CAST(product_id AS BIGINT) AS product_id,
    product_name, category, city, payment_method, sales_channel,
    customer_name, customer_email, customer_phone, email, CAST(phone AS VARCHAR) AS phone,
    {whole_number_sql('quantity')} AS quantity,
    {nan_to_null_sql('price')} AS price,
    {nan_to_null_sql('discount')} AS discount,
    CAST(transaction_date AS VARCHAR) AS transaction_date,
    CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM {table}"""


# Every stage of the silver build as a named CTE, in order.
SILVER_STAGE_CTES = (
    ("conformed", f"{_conformed_select('txn_feed_a')}\n  UNION ALL\n  {_conformed_select('txn_feed_b')}"),
    ("union_rows", f"SELECT {RAW_COLUMNS_SQL} FROM conformed"),
    ("deduplicated", "SELECT DISTINCT * FROM union_rows"),
    (
        "categorical_filled",
        """SELECT transaction_id, product_id, product_name,
    coalesce(category, 'Unknown') AS category, coalesce(city, 'Unknown') AS city,
    coalesce(payment_method, 'Unknown') AS payment_method, coalesce(sales_channel, 'Unknown') AS sales_channel,
    customer_name, customer_email, customer_phone, email, phone, quantity, price, discount, transaction_date, loaded_at
  FROM deduplicated""",
    ),
    (
        "customer_filled",
        """SELECT transaction_id, product_id, product_name, category, city, payment_method, sales_channel,
    coalesce(customer_name, 'Not Provided') AS customer_name,
    coalesce(customer_email, 'Not Provided') AS customer_email,
    coalesce(customer_phone, 'Not Provided') AS customer_phone,
    email, phone, quantity, price, discount, transaction_date, loaded_at
  FROM categorical_filled""",
    ),
    ("quantity_valid", "SELECT * FROM customer_filled WHERE quantity > 0"),
    (
        "standardized",
        f"""SELECT transaction_id, product_id,
    {title_case_sql('product_name')} AS product_name, {title_case_sql('category')} AS category,
    {title_case_sql('city')} AS city, {title_case_sql('payment_method')} AS payment_method,
    {title_case_sql('sales_channel')} AS sales_channel, {title_case_sql('customer_name')} AS customer_name,
    {title_case_sql('customer_email')} AS customer_email, {title_case_sql('customer_phone')} AS customer_phone,
    email, {title_case_sql('phone')} AS phone, quantity, price, discount, transaction_date, loaded_at
  FROM quantity_valid""",
    ),
    (
        "categories_mapped",
        """SELECT * REPLACE (CASE category WHEN 'Elec' THEN 'Electronics' WHEN 'Furn' THEN 'Furniture'
    WHEN 'Home' THEN 'Home Appliances' ELSE category END AS category)
  FROM standardized""",
    ),
    (
        "dates_resolved",
        f"""SELECT * REPLACE (coalesce({parsed_date_sql('transaction_date')}, {calendar_date_sql('transaction_date')}) AS transaction_date)
  FROM categories_mapped""",
    ),
    (
        "date_parts",
        """SELECT *, CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month_num,
    monthname(transaction_date) AS month_name, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
    dayname(transaction_date) AS day_of_week
  FROM dates_resolved""",
    ),
    (
        "masked",
        f"""SELECT * EXCLUDE (email, phone), {mask_sql('email')} AS email_masked, {mask_sql('phone')} AS phone_masked
  FROM date_parts""",
    ),
    (
        "prices",
        f"SELECT CAST(product_id AS BIGINT) AS product_id, {nan_to_null_sql('price')} AS standard_product_price FROM product_details",
    ),
    (
        "enriched",
        """SELECT m.product_id, m.* EXCLUDE (product_id), p.standard_product_price
  FROM masked m LEFT JOIN prices p ON m.product_id = p.product_id""",
    ),
    (
        "backfilled",
        "SELECT * EXCLUDE (standard_product_price) REPLACE (coalesce(price, standard_product_price) AS price) FROM enriched",
    ),
    (
        "priced",
        """SELECT *, CAST(round(TRY_CAST(price AS DECIMAL(14,4)) * (1 - TRY_CAST(discount AS DECIMAL(9,6)))
    * TRY_CAST(quantity AS DECIMAL(12,0)), 2) AS DECIMAL(18,2)) AS revenue
  FROM backfilled""",
    ),
    (
        "silver",
        """SELECT product_id, transaction_id, product_name, category, city, payment_method, sales_channel,
    customer_name, customer_email, customer_phone, quantity, price, discount, loaded_at, transaction_date,
    year, month_num, month_name, quarter, day_of_week, email_masked, phone_masked, revenue
  FROM priced WHERE revenue >= 0""",
    ),
)


def with_stages(upto: str, ctes: tuple[tuple[str, str], ...] = SILVER_STAGE_CTES) -> str:
    """A WITH clause holding every stage up to and including ``upto``."""
    names = [n for n, _ in ctes]
    chosen = ctes[: names.index(upto) + 1]
    return "WITH " + ",\n".join(f"{name} AS (\n  {body}\n)" for name, body in chosen)


RAW_ORDER = RAW_COLUMNS_SQL
DATED_ORDER = RAW_ORDER + ", year, month_num, month_name, quarter, day_of_week"
MASKED_ORDER = (
    "transaction_id, product_id, product_name, category, city, payment_method, sales_channel, customer_name, "
    "customer_email, customer_phone, quantity, price, discount, transaction_date, loaded_at, "
    "year, month_num, month_name, quarter, day_of_week, email_masked, phone_masked"
)
ENRICHED_ORDER = (
    "product_id, transaction_id, product_name, category, city, payment_method, sales_channel, customer_name, "
    "customer_email, customer_phone, quantity, price, discount, transaction_date, loaded_at, "
    "year, month_num, month_name, quarter, day_of_week, email_masked, phone_masked"
)

CONFORMED_FEEDS_SQL = f"{with_stages('conformed')}\nSELECT * FROM conformed"
UNION_SOURCES_SQL = f"{with_stages('union_rows')}\nSELECT * FROM union_rows"
DEDUPLICATED_ROWS_SQL = f"{with_stages('deduplicated')}\nSELECT * FROM deduplicated"
CATEGORICAL_FILLED_SQL = f"{with_stages('categorical_filled')}\nSELECT * FROM categorical_filled"
CUSTOMER_FILLED_SQL = f"{with_stages('customer_filled')}\nSELECT * FROM customer_filled"
QUANTITY_VALID_SQL = f"{with_stages('quantity_valid')}\nSELECT * FROM quantity_valid"
STANDARDIZED_SQL = f"{with_stages('standardized')}\nSELECT * FROM standardized"
CATEGORIES_MAPPED_SQL = f"{with_stages('categories_mapped')}\nSELECT * FROM categories_mapped"
DATES_RESOLVED_SQL = f"{with_stages('dates_resolved')}\nSELECT {RAW_ORDER} FROM dates_resolved"
DATE_PARTS_SQL = f"{with_stages('date_parts')}\nSELECT {DATED_ORDER} FROM date_parts"
MASKED_SQL = f"{with_stages('masked')}\nSELECT {MASKED_ORDER} FROM masked"
STANDARD_PRICES_SQL = f"{with_stages('prices')}\nSELECT * FROM prices"
ENRICHED_SQL = f"{with_stages('enriched')}\nSELECT {ENRICHED_ORDER}, standard_product_price FROM enriched"
BACKFILLED_SQL = f"{with_stages('backfilled')}\nSELECT {ENRICHED_ORDER} FROM backfilled"
PRICED_SQL = f"{with_stages('priced')}\nSELECT {ENRICHED_ORDER}, revenue FROM priced"
SILVER_ROWS_SQL = f"{with_stages('silver')}\nSELECT * FROM silver"

DISTINCT_DATE_TEXTS_CTE = "date_texts AS (SELECT DISTINCT transaction_date AS date_text FROM conformed WHERE transaction_date IS NOT NULL)"
PARSED_DATE_TEXTS_SQL = (
    f"{with_stages('conformed')},\n{DISTINCT_DATE_TEXTS_CTE}\n"
    f"SELECT date_text, {parsed_date_sql('date_text')} AS parsed_date FROM date_texts"
)
CALENDAR_DATE_TEXTS_SQL = (
    f"{with_stages('conformed')},\n{DISTINCT_DATE_TEXTS_CTE}\n"
    f"SELECT date_text, {calendar_date_sql('date_text')} AS calendar_date FROM date_texts"
)

# Silver built from feeds without a discount column: revenue = price x quantity.
def _without_discount(name: str, body: str) -> tuple[str, str]:
    if name == "deduplicated":
        return name, "SELECT DISTINCT * EXCLUDE (discount) FROM union_rows"
    if name in ("categorical_filled", "customer_filled", "standardized"):
        return name, body.replace("price, discount, transaction_date", "price, transaction_date")
    if name == "priced":
        return name, (
            "SELECT *, CAST(round(TRY_CAST(price AS DECIMAL(14,4)) * TRY_CAST(quantity AS DECIMAL(12,0)), 2) AS DECIMAL(18,2)) AS revenue\n"
            "  FROM backfilled"
        )
    if name == "silver":
        return name, body.replace("quantity, price, discount, loaded_at", "quantity, price, loaded_at")
    return name, body


UNDISCOUNTED_CTES = tuple(_without_discount(name, body) for name, body in SILVER_STAGE_CTES)
UNDISCOUNTED_SILVER_SQL = f"{with_stages('silver', UNDISCOUNTED_CTES)}\nSELECT * FROM silver"
