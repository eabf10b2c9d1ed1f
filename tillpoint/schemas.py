"""Declared schemas of the raw tables and of the typed tables built from them.

Tables are always read with these schemas, never inferred, so a column whose type
has drifted fails at the scan; a column that a file lacks reads as NULL.
Every column is nullable and no key is enforced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
"""Stored money: two places, room for 16 integer digits."""

MONEY_TOTAL = DecimalType(19, 2)
"""Summed money, the result type of every revenue, profit and cost total."""

RATING = DecimalType(4, 2)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TOY_PRODUCTS = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("product_cost", StringType()),
    ("product_price", StringType()),
)

TOY_PRODUCTS_TYPED = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("product_cost", MONEY),
    ("product_price", MONEY),
)

TOY_STORES = _struct(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("store_city", StringType()),
    ("store_location", StringType()),
    ("store_open_date", DateType()),
)

TOY_INVENTORY = _struct(
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("stock_on_hand", IntegerType()),
)

TOY_SALES = _struct(
    ("sale_id", LongType()),
    ("date_of_transaction", DateType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("units_sold", IntegerType()),
    ("loaded_at", TimestampNTZType()),
)

MALL_INVOICES = _struct(
    ("invoice_number", StringType()),
    ("customer_id", StringType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("category", StringType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
    ("payment_method", StringType()),
    ("invoice_date", DateType()),
    ("shopping_mall", StringType()),
)

APP_LISTINGS = _struct(
    ("app_id", LongType()),
    ("app_name", StringType()),
    ("category", StringType()),
    ("rating", RATING),
    ("reviews", LongType()),
    ("installs", LongType()),
    ("app_type", StringType()),
    ("price", MONEY),
    ("content_rating", StringType()),
    ("genres", StringType()),
    ("app_size_kb", MONEY),
    ("update_month", StringType()),
    ("update_year", StringType()),
)

RAW_ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("order_date", StringType()),
    ("product_category", StringType()),
    ("order_amount", StringType()),
    ("payment_method", StringType()),
    ("country", StringType()),
    ("state", StringType()),
    ("signup_date", StringType()),
    ("ingested_at", TimestampNTZType()),
)

CLEAN_ORDERS = _struct(
    ("order_id", LongType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("email", StringType()),
    ("order_date", DateType()),
    ("product_category", StringType()),
    ("order_amount", MONEY),
    ("payment_method", StringType()),
    ("country", StringType()),
    ("state", StringType()),
    ("signup_date", DateType()),
    ("ingested_at", TimestampNTZType()),
)

RAW_TABLES: dict[str, StructType] = {
    "toy_products": TOY_PRODUCTS,
    "toy_stores": TOY_STORES,
    "toy_inventory": TOY_INVENTORY,
    "toy_sales": TOY_SALES,
    "mall_invoices": MALL_INVOICES,
    "app_listings": APP_LISTINGS,
    "raw_orders": RAW_ORDERS,
}
