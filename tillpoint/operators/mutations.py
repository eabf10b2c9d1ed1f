"""Table changes expressed as projections that return a new DataFrame.

``update`` evaluates every right-hand side against the old row, like a SQL
``UPDATE ... SET a = .., b = ..``; chained calls fuse into one generated
projection, so a sequence of fixes is still a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Rewrite columns; with ``where``, only rows where it is true change."""
    if where is None:
        return df.withColumns(dict(assignments))
    return df.withColumns({c: F.when(where, e).otherwise(F.col(c)) for c, e in assignments.items()})


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add an all-NULL column of the given type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def retype(df: DataFrame, col: str, dtype: str, using: Column | None = None) -> DataFrame:
    """Convert a column through an expression (the column itself by default)."""
    expr = F.col(col) if using is None else using
    return df.withColumn(col, expr.cast(dtype))


def check_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Enforce a length limit: a value longer than ``n`` code points fails the job."""
    c = F.col(col)
    msg = F.concat(F.lit(f"{col} longer than {n} characters: "), F.substring(c, 1, 40))
    return df.withColumn(col, F.when(F.char_length(c) > n, F.raise_error(msg).cast("string")).otherwise(c))
