"""Parquet folders that are written beside each other and become visible when complete.

A writer puts its rows in a new folder and then adds one line to the table's
list of versions.  Readers follow the list, so a stop at any moment leaves what
they see unchanged, and folders that were never listed are never read.  One
writer at a time is assumed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillpoint.sources.tables import ensure_table

_LIST = StructType([
    StructField("written_at", LongType(), False), StructField("batch_id", StringType(), False),
    StructField("folder", StringType(), False), StructField("replaces", BooleanType(), False),
])


def write_version(df: DataFrame, table: str) -> str:
    """Write ``df`` to a new folder of the table, not yet visible; returns the folder's name."""
    folder = f"version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{folder}")
    return folder


def commit_version(spark: SparkSession, table: str, batch_id: str, folder: str, replaces: bool = False) -> None:
    """Make a written folder visible, in place of all earlier ones or beside them."""
    row = [(time.time_ns(), batch_id, folder, replaces)]
    spark.createDataFrame(row, _LIST).coalesce(1).write.mode("append").parquet(f"{table}/_versions")


def committed(spark: SparkSession, table: str) -> list[Row]:
    """All lines of the table's list, oldest first; one per batch ever written."""
    ensure_table(spark, f"{table}/_versions", _LIST)
    return spark.read.schema(_LIST).parquet(f"{table}/_versions").orderBy("written_at").collect()


def visible(versions: list[Row]) -> list[str]:
    """Folders that readers see: the last one that replaced all others, and those after it."""
    start = max((n for n, row in enumerate(versions) if row.replaces), default=0)
    return [row.folder for row in versions[start:]]


def read_versions(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All visible rows of the table; none for a table never written."""
    folders = visible(committed(spark, table))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in folders])
