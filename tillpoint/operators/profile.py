"""Counts that show at once whether tables were loaded well."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: its ``rows``, ``null_values`` and exact ``distinct_values``.

    Every table is read once.  All its columns become (column, value) rows, which are
    counted where they are read, so a value that fills a column is sent once per task.
    An empty table has 0 throughout.  Distinct values don't include NULL; text is compared exactly.
    """
    names, counted = [], None
    for table, df in tables.items():
        # Columns go by number, which is quicker to group by than their names.
        values = F.posexplode(F.array(*[F.col(column).cast("string") for column in df.columns])).alias("at", "value")
        rows = df.select(values).select((F.col("at") + len(names)).alias("number"), "value")
        names += [(len(names) + at, table, column) for at, column in enumerate(df.columns)]
        counted = rows if counted is None else counted.unionByName(rows)
    values = counted.groupBy("number", "value").agg(F.count("*").alias("n"))
    found = values.groupBy("number").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_values"), F.count("value").alias("distinct_values")
    )
    listed = df.sparkSession.createDataFrame(names, "number int, table_name string, column_name string")
    numbers = [F.coalesce(F.col(name), F.lit(0)).alias(name) for name in ("rows", "null_values", "distinct_values")]
    return listed.join(found, "number", "left").select("table_name", "column_name", *numbers)
