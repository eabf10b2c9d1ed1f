"""Exact table-wide NTILE without pulling the table into one partition.

``ntile(k) OVER (ORDER BY ...)`` with no partition makes Spark move every row
to a single task.  This operator computes the same tiles in parallel:

1. range-partition on the full sort order and sort within partitions;
2. checkpoint, so range bounds (which Spark samples) can never be re-drawn
   differently on a retry: every later step reads the same files;
3. number rows inside each partition from the scan order and count rows per
   partition (one tiny aggregate with one row per partition);
4. offset each partition by the rows before it, giving every row its global
   zero-based position ``i``;
5. with ``n`` rows, ``q = n div k`` and ``r = n mod k``, the first ``r``
   tiles hold ``q + 1`` rows and the rest ``q``.

The sort order must be total (unique over the rows) for the result to be
repeatable; callers append tie-break columns for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.operators.relational import broadcast_if_small
from tillpoint.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _partitions_for(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200"
    return max(int(conf), 1)


def global_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``__pos`` (zero-based position in ``order_by`` order) and ``__n`` (row count).

    With ``partition_by``, positions and counts are within each group of those
    columns: rows are sorted by the group columns first, and each group's
    start offset is subtracted.
    """
    shared_dir(df.sparkSession)
    p = _partitions_for(df, partitions)
    full_order = [F.col(c).asc_nulls_last() for c in partition_by] + list(order_by)
    staged = df.repartitionByRange(p, *full_order).sortWithinPartitions(*full_order).checkpoint(eager=True)
    with_id = staged.withColumn("__mid", F.monotonically_increasing_id())
    numbered = with_id.withColumns(
        {
            "__part": F.shiftright(F.col("__mid"), _ROW_BITS),
            "__row": F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
        }
    ).drop("__mid")
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__cnt"))
    # One row per partition: a window over it is tiny and bounded by the partition count.
    w = Window.orderBy("__part")
    offsets = counts.select(
        "__part",
        (F.sum("__cnt").over(w) - F.col("__cnt")).alias("__offset"),
        F.sum("__cnt").over(Window.partitionBy()).alias("__n"),
    )
    joined = numbered.join(F.broadcast(offsets), "__part", "inner")
    placed = joined.withColumn("__pos", F.col("__offset") + F.col("__row")).drop("__part", "__row", "__offset")
    if not partition_by:
        return placed
    # Groups are contiguous in the global order: a group starts where the rows of
    # all earlier groups end.  One row per group, so this is a small aggregate.
    groups = placed.groupBy(*partition_by).agg(
        F.min("__pos").alias("__start"), F.count(F.lit(1)).alias("__group_n")
    )
    cond = None
    for c in partition_by:
        eq = F.col(c).eqNullSafe(F.col(f"__g_{c}"))
        cond = eq if cond is None else cond & eq
    groups = groups.select(*[F.col(c).alias(f"__g_{c}") for c in partition_by], "__start", "__group_n")
    out = placed.join(broadcast_if_small(groups), cond, "inner")
    out = out.withColumn("__pos", F.col("__pos") - F.col("__start")).withColumn("__n", F.col("__group_n"))
    return out.drop("__start", "__group_n", *[f"__g_{c}" for c in partition_by])


def tile_of(pos: Column, n: Column, k: int) -> Column:
    """Tile number (1..k) of zero-based position ``pos`` among ``n`` rows."""
    q = F.call_function("div", n, F.lit(k))
    r = F.pmod(n, F.lit(k))
    big = r * (q + 1)
    first = F.call_function("div", pos, q + 1) + 1
    rest = r + F.call_function("div", pos - big, F.when(q > 0, q)) + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def global_ntile(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    name: str,
    partitions: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: ``ntile(k)`` in ``order_by`` order over the table or each group.

    Equals ``ntile(k) OVER (PARTITION BY partition_by ORDER BY order_by)``.
    """
    placed = global_positions(df, order_by, partitions, partition_by)
    return placed.withColumn(name, tile_of(F.col("__pos"), F.col("__n"), k)).drop("__pos", "__n")
