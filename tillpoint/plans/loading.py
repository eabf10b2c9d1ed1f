"""Ingest jobs: load raw batches into typed tables with validation reports.

* ``ingest_sales_batch``: append sale lines once per batch, partitioned by
  transaction year and month, counting unknown stores, unknown products and
  NULL units while writing;
* ``replace_inventory_snapshot``: replace the stock snapshot whole, counting
  unknown references, NULL stock and repeated store/product pairs;
* ``load_products``: parse price text into money and report unreadable prices;
* ``ingest_invoice_batch``: append mall invoices once per batch, counting
  NULL customers, prices and dates and repeated invoice numbers.

Nothing is dropped or corrected on the way in: checks only count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillpoint.plans.retail import typed_products
from tillpoint.schemas import MALL_INVOICES, TOY_INVENTORY, TOY_PRODUCTS_TYPED, TOY_SALES
from tillpoint.session import run_dir
from tillpoint.sources import read_raw, table_path
from tillpoint.sources.ingest import (
    append_batch_once,
    load_new_files,
    read_batches,
    unknown_id,
    unreadable_price_rows,
    write_report,
)
from tillpoint.sources.versions import commit_version, read_versions, write_version

_SALES_PARTITIONS = StructType([StructField("year", IntegerType(), True), StructField("month", IntegerType(), True)])


def ingest_sales_batch(
    sales: DataFrame, products: DataFrame, stores: DataFrame, table: str, batch_id: str
) -> DataFrame:
    """Append a batch of sale lines to the sales table once; return the validation report.

    The report counts rows, rows of unknown stores, rows of unknown products
    (NULL ids count as unknown) and rows with NULL units; flagged rows are
    still loaded.  A batch already in the table is skipped.
    """
    spark = sales.sparkSession
    flagged = unknown_id(sales, stores, "store_id", "__unknown_store")
    flagged = unknown_id(flagged, products, "product_id", "__unknown_product")
    append_batch_once(
        flagged,
        table,
        batch_id,
        partition_by=[("year", F.year("date_of_transaction")), ("month", F.month("date_of_transaction"))],
        checks={
            "rows": F.lit(True),
            "unknown_stores": F.col("__unknown_store"),
            "unknown_products": F.col("__unknown_product"),
            "null_units": F.col("units_sold").isNull(),
        },
        keep=TOY_SALES.fieldNames(),
        report=lambda counts: write_report(spark, table, "validation", batch_id, counts),
    )
    return spark.read.parquet(f"{table}/_reports/validation/batch_id={batch_id}")


def ingest_sales_files(spark: SparkSession, path: str, products: DataFrame, stores: DataFrame, table: str) -> list[str]:
    """Append the sale lines of all files under ``path`` that the table doesn't have yet; returns the new batches."""
    return load_new_files(spark, path, TOY_SALES, table, lambda rows, name: ingest_sales_batch(rows, products, stores, table, name))


def read_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The sales table with its six declared columns."""
    return read_batches(spark, table, TOY_SALES, _SALES_PARTITIONS)


def replace_inventory_snapshot(inventory: DataFrame, products: DataFrame, stores: DataFrame, table: str) -> DataFrame:
    """Replace the stock snapshot whole; return its validation report.

    The new snapshot is written beside the old one, which readers see until the
    new one is complete.

    Unknown stores and products (NULL ids count as unknown) and NULL stock are
    counted while writing; repeated (store_id, product_id) pairs are counted
    from the written snapshot.
    """
    spark = inventory.sparkSession
    from pyspark.sql import Observation

    flagged = unknown_id(inventory, stores, "store_id", "__unknown_store")
    flagged = unknown_id(flagged, products, "product_id", "__unknown_product")
    obs = Observation("inventory_checks")
    observed = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__unknown_store"), 1)).alias("unknown_stores"),
        F.count(F.when(F.col("__unknown_product"), 1)).alias("unknown_products"),
        F.count(F.when(F.col("stock_on_hand").isNull(), 1)).alias("null_stock"),
    )
    snapshot = write_version(observed.select(*TOY_INVENTORY.fieldNames()), table)
    counts = dict(obs.get)
    written = spark.read.schema(TOY_INVENTORY).parquet(f"{table}/{snapshot}")
    repeated = written.groupBy("store_id", "product_id").count().filter(F.col("count") > 1)
    counts["repeated_pairs"] = repeated.count()
    report = write_report(spark, table, "validation", snapshot, counts)
    commit_version(spark, table, snapshot, snapshot, replaces=True)
    return report


def read_inventory_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The latest complete stock snapshot."""
    return read_versions(spark, table, TOY_INVENTORY)


def load_products(products: DataFrame, table: str) -> DataFrame:
    """Write the typed products table and a report of rows with unreadable price text."""
    spark = products.sparkSession
    typed_products(products).write.mode("overwrite").parquet(table)
    unreadable_price_rows(products).write.mode("overwrite").parquet(f"{table}_unreadable_prices")
    return spark.read.schema(TOY_PRODUCTS_TYPED).parquet(table)


def ingest_invoice_batch(invoices: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Append a batch of invoices once; return its validation report.

    Counts NULL customer ids, NULL prices and NULL invoice dates while writing,
    and the invoice numbers that occur more than once within the batch.
    """
    spark = invoices.sparkSession

    def report(counts: dict) -> None:
        batch = read_invoice_table(spark, table, batch_id)
        repeated = batch.filter(F.col("invoice_number").isNotNull()).groupBy("invoice_number").count()
        repeats = repeated.filter(F.col("count") > 1).count()
        write_report(spark, table, "validation", batch_id, counts | {"repeated_invoice_numbers": repeats})

    append_batch_once(
        invoices,
        table,
        batch_id,
        checks={
            "rows": F.lit(True),
            "null_customer_id": F.col("customer_id").isNull(),
            "null_price": F.col("price").isNull(),
            "null_invoice_date": F.col("invoice_date").isNull(),
        },
        report=report,
    )
    return spark.read.parquet(f"{table}/_reports/validation/batch_id={batch_id}")


def ingest_invoice_files(spark: SparkSession, path: str, table: str) -> list[str]:
    """Append the invoices of all files under ``path`` that the table doesn't have yet; returns the new batches."""
    return load_new_files(spark, path, MALL_INVOICES, table, lambda rows, name: ingest_invoice_batch(rows, table, name))


def read_invoice_table(spark: SparkSession, table: str, batch_id: str | None = None) -> DataFrame:
    """The invoice table with its ten declared columns; one batch of it if named."""
    return read_batches(spark, table, MALL_INVOICES, batch_id=batch_id)


# ---------------------------------------------------------------- jobs over a table folder


def run_ingest_toy_sales(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the files of the folder's sale lines that are new and return the sales table."""
    table = table or f"{run_dir(spark, 'ingest_toy_sales')}/toy_sales"
    products, stores = (read_raw(spark, root, n) for n in ("toy_products", "toy_stores"))
    ingest_sales_files(spark, table_path(root, "toy_sales"), products, stores, table)
    return read_sales_table(spark, table)


def run_ingest_toy_inventory(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Replace the inventory snapshot from the folder and return it."""
    table = table or f"{run_dir(spark, 'ingest_toy_inventory')}/toy_inventory"
    inventory, products, stores = (read_raw(spark, root, n) for n in ("toy_inventory", "toy_products", "toy_stores"))
    replace_inventory_snapshot(inventory, products, stores, table)
    return read_inventory_snapshot(spark, table)


def run_ingest_toy_products(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Load the raw product file into the typed products table and return it."""
    table = table or f"{run_dir(spark, 'ingest_toy_products')}/toy_products"
    return load_products(read_raw(spark, root, "toy_products"), table)


def run_ingest_mall_invoices(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Append the files of the folder's invoices that are new and return the invoice table."""
    table = table or f"{run_dir(spark, 'ingest_mall_invoices')}/mall_invoices"
    ingest_invoice_files(spark, table_path(root, "mall_invoices"), table)
    return read_invoice_table(spark, table)
