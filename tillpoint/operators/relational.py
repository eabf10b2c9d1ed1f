"""Joins, top-k, top-per-group and grand totals, written to scale.

* ``lookup_join`` broadcasts a dimension only after counting that it is small;
  beyond the bound it falls back to a shuffle join, where adaptive execution
  splits hot keys.
* ``top_per_group`` aggregates the group's best value and joins it back, so a
  group holding a third of the table is never sorted inside one task.
* ``share_of_total`` divides by a scalar subquery instead of an unpartitioned
  window, which would pull every row into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 500_000
"""Largest dimension, in rows, that ``lookup_join`` ships to every executor."""


DEFAULT_BROADCAST_BYTES = 64_000_000
"""Largest dimension, in bytes of its values, that ``lookup_join`` ships to every executor."""


def _fits(dim: DataFrame, max_rows: int) -> bool:
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in dim.dtypes if kind in ("string", "binary")]
    width = sum(texts, F.lit(16 * (len(dim.columns) - len(texts)))).cast("long")
    rows, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= DEFAULT_BROADCAST_BYTES


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it is small in rows and in bytes.

    The data is measured on every call, since a table may have grown under the
    same name.  The count stops after ``max_rows + 1`` rows.  Meant for stored
    dimensions; leave aggregates of facts to adaptive execution, which learns
    their size while they run.
    """
    if _fits(dim, max_rows):
        return F.broadcast(dim)
    return dim


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a lookup table of bounded but unchecked size."""
    return fact.join(broadcast_if_small(dim, max_rows), on, how)


def top_k(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a partial sort per partition)."""
    return df.orderBy(*order_by).limit(n)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    highest: bool = True,
) -> DataFrame:
    """Rows whose ``value`` equals the best non-NULL ``value`` of their group, ties kept.

    Group keys compare NULL-safely, so NULL keys form one group.  The best
    value per group comes from a partially aggregated ``groupBy``; joining it
    back needs no per-group sort, so skewed groups stay spread over tasks.
    """
    best_fn = F.max if highest else F.min
    rated = df.filter(F.col(value).isNotNull())
    best = rated.groupBy(*keys).agg(best_fn(value).alias("__best"))
    best = best.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__best")
    cond = F.col(value) == F.col("__best")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    joined = rated.join(best, cond, "inner")
    return joined.select(*df.columns)


def with_total(
    df: DataFrame,
    key: str,
    aggs: Sequence[Column],
    label: str,
) -> DataFrame:
    """Group on ``key`` and add one grand-total row whose key reads ``label``.

    The total row is recognised with ``grouping()``, so a NULL key stays NULL
    instead of being mistaken for the total; empty input gives no rows.
    """
    out = df.rollup(key).agg(*aggs, F.grouping(key).alias("__is_total"))
    return out.select(
        F.when(F.col("__is_total") == 1, F.lit(label)).otherwise(F.col(key)).alias(key),
        *[c for c in out.columns if c not in (key, "__is_total")],
    )


def share_of_total(df: DataFrame, col: str) -> Column:
    """The grand total of ``col`` over ``df`` as a scalar subquery column."""
    return df.agg(F.sum(col)).scalar()
