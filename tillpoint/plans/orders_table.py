"""A cleaned orders table with one current row per order id, merged batch by batch.

Orders arrive in batches and may be corrected later (same order id, later
``ingested_at``).  A merge keeps, per order id, the row with the greatest
``ingested_at``; identical arrival times are broken by the raw columns in
table order as binary text, NULL lowest.  That precedence key is stored with
each row, so the choice is the same whichever batch a row arrived in, and an
older row arriving late replaces nothing.

A merge writes only its batch, reduced to one row per order id, to a new folder
that becomes visible when it is complete (see ``sources.versions``).  Readers take
the row of highest precedence per id over all visible folders.  After every
``COMPACT_AFTER`` merges the visible rows are rewritten as one folder, so reads stay
cheap.  Nothing is overwritten: a merge that stops midway leaves the table as it
was, and running it again completes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillpoint.functions import round_half_away, rounded_mean, to_money
from tillpoint.functions.dates import micros_between
from tillpoint.plans.cleaning import clean_orders
from tillpoint.schemas import CLEAN_ORDERS, RAW_ORDERS
from tillpoint.session import run_dir
from tillpoint.sources import read_raw
from tillpoint.sources.versions import commit_version, committed, read_versions, visible, write_version

COMPACT_AFTER = 16
"""Visible folders after which a merge rewrites the table as one."""

# Raw columns after the key, in table order, that break ties between rows of the same arrival time.
_TIE_COLUMNS = [f.name for f in RAW_ORDERS.fields if f.name not in ("order_id", "ingested_at")]

_VALUES = [c for c in CLEAN_ORDERS.fieldNames() if c != "order_id"]

_RAW_TYPES = {f.name: f.dataType for f in RAW_ORDERS.fields}

# Stored rows: the cleaned columns and the precedence key.
_STORED_SCHEMA = StructType(
    [
        *CLEAN_ORDERS.fields,
        StructField(
            "__rank",
            StructType([StructField(c, _RAW_TYPES[c]) for c in ["ingested_at", *_TIE_COLUMNS]]),
        ),
    ]
)


def _latest(rows: DataFrame) -> DataFrame:
    # A max over (rank, values) structs is aggregated partially before the shuffle,
    # so an id corrected many times is reduced inside each task.
    best = F.max(F.struct(F.col("__rank"), *[F.col(c) for c in _VALUES])).alias("__best")
    return rows.groupBy("order_id").agg(best).select(
        "order_id", *[F.col(f"__best.{c}").alias(c) for c in _VALUES], F.col("__best.__rank").alias("__rank")
    )


def current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The current cleaned orders, one row per order id (none for a table never merged into)."""
    return _latest(read_versions(spark, table, _STORED_SCHEMA)).select(*CLEAN_ORDERS.fieldNames())


def latest_orders(raw: DataFrame) -> DataFrame:
    """The latest version of every order of a raw history, cleaned; orders without an id are left out."""
    return _latest(_ranked(raw)).select(*CLEAN_ORDERS.fieldNames())


def _ranked(raw: DataFrame) -> DataFrame:
    rank = F.struct(F.col("ingested_at"), *[F.col(c) for c in _TIE_COLUMNS])
    return clean_orders(raw.filter(F.col("order_id").isNotNull()).withColumn("__rank", rank), carry=("__rank",))


def merge_order_batch(raw_batch: DataFrame, table: str, batch_id: str, compact_after: int = COMPACT_AFTER) -> bool:
    """Merge one raw batch into the orders table; False when the batch was merged before."""
    spark = raw_batch.sparkSession
    versions = committed(spark, table)
    if any(row.batch_id == batch_id for row in versions):
        return False
    commit_version(spark, table, batch_id, write_version(_latest(_ranked(raw_batch)), table))
    if len(visible(versions)) + 1 >= compact_after:
        whole = write_version(_latest(read_versions(spark, table, _STORED_SCHEMA)), table)
        commit_version(spark, table, f"compaction-{whole}", whole, replaces=True)
    return True


def _quarters(raw: DataFrame) -> list[tuple[str, Column]]:
    """Name and condition of each quarter of arrival, oldest first; the name changes with the quarter's rows."""
    arrived = F.col("ingested_at")
    code = F.sum(F.xxhash64(*raw.columns).cast("decimal(38,0)")).alias("code")
    found = raw.groupBy(F.year(arrived).alias("year"), F.quarter(arrived).alias("quarter")).agg(F.count("*").alias("rows"), code)
    parts = []
    for row in found.orderBy("year", "quarter").collect():
        if row.year is None:
            parts.append((f"undated-{row.rows}-{row.code}", arrived.isNull()))
            continue
        start, after = (row.year, 3 * row.quarter - 2), (row.year + row.quarter // 4, 3 * (row.quarter % 4) + 1)
        low, high = (F.lit(f"{year:04d}-{month:02d}-01").cast("timestamp_ntz") for year, month in (start, after))
        parts.append((f"{row.year}-q{row.quarter}-{row.rows}-{row.code}", (arrived >= low) & (arrived < high)))
    return parts


def upsert_by_quarter(raw: DataFrame, table: str) -> DataFrame:
    """Merge a raw order history into the table, one batch per quarter of ``ingested_at``.

    A quarter that has gained rows since it was last merged is merged again,
    which changes only what those rows change.
    """
    for name, condition in _quarters(raw):
        merge_order_batch(raw.filter(condition), table, name)
    return current_orders(raw.sparkSession, table)


def run_upsert_clean_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    table = table or f"{run_dir(spark, 'upsert_clean_orders')}/orders"
    return upsert_by_quarter(read_raw(spark, root, "raw_orders"), table)


def order_corrections_report(raw: DataFrame) -> DataFrame:
    """Per month of first arrival: orders, how many were corrected later, and how late.

    An order is corrected when its id arrives again with a later
    ``ingested_at``; exact repeats (same arrival time) are not corrections.
    Each id is reduced to its first and last arrival and its number of
    distinct arrival times; the distinct count is planned as a partial
    aggregate on (id, arrival), so repeats collapse before the shuffle and a
    hot id costs one row per task.  ``avg_correction_hours`` is the mean time
    from first to last arrival over corrected orders, rounded half away from
    zero to two places; ``max_correction_days`` is the longest in whole days.
    Rows without an order id belong to no order; arrivals with a NULL time count for nothing.
    """
    per_order = raw.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("ingested_at").alias("__first"),
        F.max("ingested_at").alias("__last"),
        F.countDistinct("ingested_at").alias("__arrivals"),
    )
    corrected = F.col("__arrivals") > 1
    delay_us = micros_between(F.col("__first"), F.col("__last"))
    by_month = per_order.groupBy(
        F.year("__first").alias("year"), F.month("__first").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(corrected, F.lit(1))).alias("corrected_orders"),
        F.sum(F.when(corrected, delay_us)).alias("__delay_us"),
        F.max(F.when(corrected, F.floor(delay_us / F.lit(86_400_000_000)))).cast("int").alias("max_correction_days"),
    )
    hours = round_half_away(F.col("__delay_us"), F.col("corrected_orders") * F.lit(3_600_000_000), 2)
    return by_month.select(
        "year",
        "month",
        "orders",
        "corrected_orders",
        round_half_away(F.col("corrected_orders") * F.lit(100), F.col("orders"), 2).alias("pct_corrected"),
        hours.alias("avg_correction_hours"),
        "max_correction_days",
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def order_value_report(orders: DataFrame) -> DataFrame:
    """Orders and their value per month and product category, NULL a value in each.

    ``orders`` holds one cleaned row per order, as ``current_orders`` and ``latest_orders`` return them.
    ``mean_value`` is the mean of the orders that have an amount, rounded half away from zero.
    """
    months = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    return orders.groupBy(*months, "product_category").agg(
        F.count("*").alias("orders"),
        F.count("order_amount").alias("valued_orders"),
        to_money(F.sum("order_amount")).alias("order_value"),
        rounded_mean("order_amount", 2, dtype="decimal(19,2)").alias("mean_value"),
    )


def run_order_value_report(spark: SparkSession, root: str) -> DataFrame:
    return order_value_report(latest_orders(read_raw(spark, root, "raw_orders")))


def run_order_corrections_report(spark: SparkSession, root: str) -> DataFrame:
    return order_corrections_report(read_raw(spark, root, "raw_orders"))
