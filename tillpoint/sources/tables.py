"""Declared-schema reads of the raw tables in a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads always pass the declared schema, so column pruning and filter pushdown
reach the Parquet scan and a file whose types have drifted fails; a column
that a file lacks reads as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillpoint.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a table its declared columns and types, in their order.

    Other columns are left out and missing ones are NULL.  A value that can't be
    converted fails the job and is named in the error.
    """
    found = dict(df.dtypes)

    def column(field: StructField) -> Column:
        name, kind = field.name, field.dataType
        if found.get(name) in (None, kind.simpleString()):
            return (F.col(name) if name in found else F.lit(None).cast(kind)).alias(name)
        value = F.col(name)
        problem = F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), F.substring(value.cast("string"), 1, 40))
        return F.when(value.isNotNull(), F.coalesce(value.try_cast(kind), F.raise_error(problem).cast(kind))).alias(name)

    return df.select(*map(column, schema.fields))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Create the Parquet table at ``path`` empty when it does not exist yet.

    Appending no rows leaves an existing table as it is and otherwise writes
    just the folder (unpartitioned, one empty file that carries the schema),
    so later reads of ``path`` with ``schema`` never meet a missing folder.
    """
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)
