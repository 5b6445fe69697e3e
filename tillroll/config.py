"""Settings shared by the cleaning, pricing and reporting steps.

Every constant that decides a result (labels, formats, sentinels, the category
mapping) lives here so a feed with different conventions can be handled by
passing another ``CleaningConfig`` instead of editing the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The declared layout of a transaction feed after header normalisation, in
# file order. Spreadsheet exports type cells loosely, so every feed is cast to
# this schema rather than trusted as inferred.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Columns a feed must carry for silver to be built; the rest are optional.
REQUIRED_FEED_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "city",
    "quantity",
    "price",
    "email",
    "transaction_date",
)
REQUIRED_PRODUCT_COLUMNS = ("product_id", "price")

# Accepted date layouts, tried in this order; the first that reads the whole
# text as a real date wins, so an ambiguous 03-04-2024 is read month first.
DATE_FORMATS = ("MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")

# Abbreviated category labels (after title-casing) and their full names.
CATEGORY_MAPPING = {
    "Elec": "Electronics",
    "Furn": "Furniture",
    "Home": "Home Appliances",
}

# The canonical categories a learned imputation may predict.
CANONICAL_CATEGORIES = (
    "Electronics",
    "Furniture",
    "Home Appliances",
    "Clothing",
    "Kitchen",
    "Toys",
)

UNKNOWN = "Unknown"
NOT_PROVIDED = "Not Provided"
MASKED_NONE = "MASKED_NONE"

# Exact money: prices to 4 places, discounts to 6, stored revenue to 2.
PRICE_TYPE = T.DecimalType(14, 4)
DISCOUNT_TYPE = T.DecimalType(9, 6)
QUANTITY_TYPE = T.DecimalType(12, 3)
# For the rare lines with values beyond the types above.
LARGE_PRICE_TYPE = T.DecimalType(20, 4)
LARGE_DISCOUNT_TYPE = T.DecimalType(16, 6)
LARGE_QUANTITY_TYPE = T.DecimalType(18, 3)
# With a large price and a usual discount, whole quantities up to here still give an exact product.
SMALL_QUANTITY_TYPE = T.DecimalType(6, 0)
MONEY_TYPE = T.DecimalType(18, 2)

# Silver column order, as published.
SILVER_COLUMNS = (
    "product_id",
    "transaction_id",
    "product_name",
    "category",
    "city",
    "payment_method",
    "sales_channel",
    "customer_name",
    "customer_email",
    "customer_phone",
    "quantity",
    "price",
    "discount",
    "loaded_at",
    "transaction_date",
    "year",
    "month_num",
    "month_name",
    "quarter",
    "day_of_week",
    "email_masked",
    "phone_masked",
    "revenue",
)

SILVER_TABLE = "retail_silver"
GOLD_TABLES = (
    "gold_revenue_by_category",
    "gold_revenue_by_city",
    "gold_top_products",
    "gold_monthly_trend",
    "gold_revenue_by_channel",
)


@dataclass(frozen=True)
class CleaningConfig:
    """Names and rules for turning raw feeds into silver rows."""

    categorical_columns: tuple[str, ...] = ("city", "category", "payment_method", "sales_channel")
    customer_columns: tuple[str, ...] = ("customer_name", "customer_email", "customer_phone")
    # Text columns that keep their case and padding through standardisation.
    text_exclude: tuple[str, ...] = ("transaction_id", "email", "transaction_date")
    # Raw contact columns and the digest columns that replace them.
    pii_columns: tuple[tuple[str, str], ...] = (("email", "email_masked"), ("phone", "phone_masked"))
    category_mapping: dict[str, str] = field(default_factory=lambda: dict(CATEGORY_MAPPING))
    date_column: str = "transaction_date"
    date_formats: tuple[str, ...] = DATE_FORMATS
    # Read ambiguous dates by this landing time; None reads them month first.
    landing_column: str | None = None
    key_column: str = "product_id"
    quantity_column: str = "quantity"
    price_column: str = "price"
    discount_column: str = "discount"
    # "fraction" reads discount as a share of price; "amount" subtracts it per unit.
    discount_kind: str = "fraction"
    # Product tables up to this many rows are broadcast to the join.
    broadcast_max_rows: int = 1_000_000


DEFAULT_CONFIG = CleaningConfig()
