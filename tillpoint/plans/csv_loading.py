"""Loading the raw tables from headed CSV files, with a profile and previews to look over."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import profile_columns
from tillpoint.plans.retail import preview, typed_products
from tillpoint.schemas import RAW_TABLES
from tillpoint.sources.csv import read_csv, write_csv

PREVIEWED = ("toy_products", "toy_stores", "toy_sales", "toy_inventory")
"""Tables of which the first ten rows are exported."""


def load_csv_tables(spark: SparkSession, files: Mapping[str, str], target: str) -> DataFrame:
    """Write a typed Parquet table under ``target`` for every CSV file or folder, and return their profile.

    ``files`` has the location of each table by the table's name.  Prices become exact
    money, and NULL where they are no amount; any other value that doesn't fit its
    declared type fails the load.  All rows are loaded, repeats included.  Previews of
    the toy chain's tables go to ``target/previews``.  A table that exists already is an error.
    """
    loaded = {}
    for name, path in files.items():
        rows = read_csv(spark, path, RAW_TABLES[name])
        typed = typed_products(rows) if name == "toy_products" else rows
        typed.write.parquet(f"{target}/{name}.parquet")
        loaded[name] = spark.read.schema(typed.schema).parquet(f"{target}/{name}.parquet")
        if name in PREVIEWED:
            write_csv(preview(loaded[name]), f"{target}/previews/{name}", single_file=True)
    return profile_columns(loaded)
