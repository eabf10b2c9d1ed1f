"""The wide sales table that dashboards read, and the sales that don't belong in it.

Every sale is looked up once.  A sale whose product and store are both known becomes a
row for each pairing of them; any other sale is set aside unchanged.  Both kinds are written
together, parted by ``known``, so that each sale is in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillpoint.functions import to_money
from tillpoint.operators import lookup_join
from tillpoint.plans.retail import typed_products
from tillpoint.schemas import MONEY_TOTAL, TOY_SALES
from tillpoint.session import run_dir, setting
from tillpoint.sources import read_raw

MART_COLUMNS = [
    "sale_id", "date_of_transaction", "store_id", "store_name", "store_city", "store_location", "product_id", "product_name",
    "product_category", "units_sold", "revenue", "profit",
]

_STORED = StructType([*TOY_SALES.fields])
for _name in ("product_name", "product_category", "store_name", "store_city", "store_location"):
    _STORED.add(_name, "string")
_STORED.add("revenue", MONEY_TOTAL).add("profit", MONEY_TOTAL).add("known", "boolean")


def _rows_by_key(dim: DataFrame, key: str, name: str) -> DataFrame:
    """One row per key with all rows that have it, so that a lookup never multiplies sales."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(F.struct(*[c for c in dim.columns if c != key])).alias(name))


def write_sales_mart(sales: DataFrame, products: DataFrame, stores: DataFrame, table: str) -> None:
    """Write the mart and the sales set aside to the new Parquet table ``table``.

    Products and stores that are listed repeatedly pair with each sale as often.
    ``revenue`` and ``profit`` are NULL if one of their factors is.
    """
    places = stores.select("store_id", "store_name", "store_city", "store_location")
    found = lookup_join(sales, _rows_by_key(typed_products(products), "product_id", "products"), "product_id", "left")
    found = lookup_join(found, _rows_by_key(places, "store_id", "stores"), "store_id", "left")
    found = found.withColumn("known", F.col("products").isNotNull() & F.col("stores").isNotNull())
    found = found.withColumn("product", F.explode_outer(F.when(F.col("known"), F.col("products"))))
    found = found.withColumn("store", F.explode_outer(F.when(F.col("known"), F.col("stores"))))
    wide = found.select(*TOY_SALES.fieldNames(), "product.*", "store.*", "known")
    wide = wide.withColumns({
        "revenue": to_money(F.col("product_price") * F.col("units_sold")),
        "profit": to_money((F.col("product_price") - F.col("product_cost")) * F.col("units_sold")),
    })
    # Both kinds of rows are written side by side, without sorting a whole task's wide rows first.
    with setting(sales.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        wide.drop("product_price", "product_cost").write.partitionBy("known").parquet(table)


def read_sales_mart(spark: SparkSession, table: str) -> DataFrame:
    """Sales of known products and stores, with what dashboards need of both."""
    return spark.read.schema(_STORED).parquet(table).where("known").select(*MART_COLUMNS)


def read_unknown_sales(spark: SparkSession, table: str) -> DataFrame:
    """Sales without a known product and store, as they came."""
    return spark.read.schema(_STORED).parquet(table).where("NOT known").select(*TOY_SALES.fieldNames())


def run_sales_mart(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    table = table or f"{run_dir(spark, 'sales_mart')}/sales"
    write_sales_mart(*(read_raw(spark, root, name) for name in ("toy_sales", "toy_products", "toy_stores")), table)
    return read_sales_mart(spark, table)
