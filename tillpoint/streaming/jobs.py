"""Incremental jobs on Structured Streaming, restartable from their checkpoints.

Appending jobs use the Parquet file sink, whose commit log makes each
micro-batch land exactly once.  Aggregating jobs keep running totals in
Spark's state store and emit the groups a micro-batch changed (``update``
mode) to a *changelog* table, one ``batch_id=`` partition per micro-batch,
written with dynamic partition overwrite so a replayed micro-batch replaces
its own rows.  ``current_totals`` reads the changelog as the current result:
for every group, the row of the latest micro-batch that touched it.  Every
``COMPACT_EVERY`` micro-batches the totals so far are written beside the changelog,
and readers then skip its older partitions, so they read one row per group and a
bounded number of micro-batches however long a job has run.  Partitions up to the
``batch_id`` of the last compaction are not read again and can be archived.

Every job takes the location of its source, its output and its checkpoint as
arguments, and ``run_*`` jobs place them in a fresh folder under the shared
checkpoint folder.  ``trigger(availableNow=True)`` processes what has arrived
and stops, which suits scheduled runs; drop it to run continuously.
``files_per_trigger`` bounds a micro-batch, so that a backlog is worked off in parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillpoint.functions import to_money
from tillpoint.operators import lookup_join
from tillpoint.plans.cleaning import clean_orders
from tillpoint.plans.retail import typed_products
from tillpoint.schemas import CLEAN_ORDERS, MALL_INVOICES, RAW_ORDERS, TOY_SALES
from tillpoint.session import run_dir
from tillpoint.sources import read_raw, table_path
from tillpoint.sources.versions import commit_version, committed, write_version

LATE_AFTER_HOURS = 168
COMPACT_EVERY = 100
"""Micro-batches between two compactions of a changelog."""


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of the files that land in it, with a declared schema.

    ``path`` is a folder that receives new files, or a single Parquet file, in
    which case its folder is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = [f.rstrip("/") for f in files]
    if len(single) == 1 and single[0].endswith("/" + path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _changelog_writer(path: str, keys: Sequence[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        if batch_id and batch_id % COMPACT_EVERY == 0:
            compact_changelog(batch.sparkSession, path, keys, batch_id, changes.schema)

    return write


def _changes(spark: SparkSession, changelog: str, schema: StructType | None = None) -> tuple[int, DataFrame]:
    """The first micro-batch that no compaction covers, and all rows the current totals follow from."""
    reader = spark.read.schema(schema) if schema else spark.read
    log = reader.parquet(changelog).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    compactions = committed(spark, f"{changelog}_totals")
    if not compactions:
        return 0, log
    start, folder = int(compactions[-1].batch_id), compactions[-1].folder
    totals = spark.read.schema(log.schema).parquet(f"{changelog}_totals/{folder}")
    return start, totals.unionByName(log.where(F.col("batch_id") >= start))


def _latest(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each group's row from the latest micro-batch that touched it."""
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def compact_changelog(
    spark: SparkSession, changelog: str, keys: Sequence[str], before: int, schema: StructType | None = None
) -> None:
    """Write the totals of all micro-batches before ``before`` beside the changelog, for readers to start from.

    Those micro-batches must have ended: one that is replayed after a stop has to
    come later.  Readers see the new totals once they are complete; a stop before
    that leaves the earlier ones in place, and compacting again changes nothing.
    """
    start, changes = _changes(spark, changelog, schema)
    if start >= before:
        return
    values = [name for name in changes.columns if name not in keys]
    totals = _latest(changes.where(F.col("batch_id") < before), keys, values)
    commit_version(spark, f"{changelog}_totals", str(before), write_version(totals, f"{changelog}_totals"), replaces=True)


def current_totals(spark: SparkSession, changelog: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current result held in a changelog: each group's row from its latest micro-batch."""
    return _latest(_changes(spark, changelog)[1], keys, values)


def _aggregate_to_changelog(
    agg: DataFrame, keys: Sequence[str], changelog: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(changelog, keys)).option(
        "checkpointLocation", checkpoint
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- cleaned orders


def stream_clean_orders(
    spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Clean raw orders as they arrive and append them to the cleaned table."""
    raw = read_stream(spark, source, RAW_ORDERS, files_per_trigger)
    writer = (
        clean_orders(raw)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_stream_clean_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_clean_orders")
    _run(stream_clean_orders(spark, table_path(root, "raw_orders"), f"{out_dir}/clean_orders", f"{out_dir}/_checkpoint"))
    return spark.read.schema(CLEAN_ORDERS).parquet(f"{out_dir}/clean_orders")


# ---------------------------------------------------------------- monthly revenue


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    stores: DataFrame,
    changelog: str,
    checkpoint: str,
    once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep revenue per transaction month current; late lines count in their own month.

    Products and stores are fixed lookups joined to every micro-batch (broadcast
    after a size check).  State holds one running sum per month.
    """
    sales = read_stream(spark, source, TOY_SALES, files_per_trigger).select("date_of_transaction", "store_id", "product_id", "units_sold")
    priced = lookup_join(sales, typed_products(products).select("product_id", "product_price"), "product_id")
    known = lookup_join(priced, stores.select("store_id"), "store_id")
    agg = known.groupBy(
        F.year("date_of_transaction").alias("year"), F.month("date_of_transaction").alias("month")
    ).agg(to_money(F.sum(F.col("product_price") * F.col("units_sold"))).alias("revenue"))
    return _aggregate_to_changelog(agg, ["year", "month"], changelog, checkpoint, once)


def run_stream_monthly_revenue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_monthly_revenue")
    products, stores = read_raw(spark, root, "toy_products"), read_raw(spark, root, "toy_stores")
    changelog = f"{out_dir}/monthly_revenue_changes"
    _run(stream_monthly_revenue(spark, table_path(root, "toy_sales"), products, stores, changelog, f"{out_dir}/_checkpoint"))
    return current_totals(spark, changelog, ["year", "month"], ["revenue"])


# ---------------------------------------------------------------- daily store units


def too_late(late_after_hours: int = LATE_AFTER_HOURS):
    """True when ``loaded_at`` is more than the limit after midnight of the transaction date."""
    deadline = F.col("date_of_transaction").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    return F.coalesce(F.col("loaded_at") > deadline, F.lit(False))


def stream_daily_store_units(
    spark: SparkSession,
    source: str,
    changelog: str,
    late_table: str,
    checkpoint: str,
    late_after_hours: int = LATE_AFTER_HOURS,
    once: bool = True,
    files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Daily units per store from the sales stream; too-late lines go to a side table.

    Lateness is a property of each line (its load time against its
    transaction date), so the split is the same whatever order lines arrive
    in.  Two queries share the source: one appends too-late lines unchanged
    to ``late_table``, the other keeps per-store, per-day totals of the rest.
    """
    sales = read_stream(spark, source, TOY_SALES, files_per_trigger)
    late = too_late(late_after_hours)
    side = sales.filter(late).writeStream.format("parquet").outputMode("append").option("path", late_table).option(
        "checkpointLocation", f"{checkpoint}/late"
    )
    if once:
        side = side.trigger(availableNow=True)
    agg = (
        sales.filter(~late)
        .groupBy("store_id", "date_of_transaction")
        .agg(F.sum("units_sold").cast("bigint").alias("units"), F.count(F.lit(1)).alias("sale_rows"))
    )
    return side.start(), _aggregate_to_changelog(
        agg, ["store_id", "date_of_transaction"], changelog, f"{checkpoint}/totals", once
    )


def run_stream_daily_store_units(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_daily_store_units")
    changelog = f"{out_dir}/daily_store_units_changes"
    side, totals = stream_daily_store_units(
        spark, table_path(root, "toy_sales"), changelog, f"{out_dir}/late_sales", f"{out_dir}/_checkpoint"
    )
    _run(side)
    _run(totals)
    return current_totals(spark, changelog, ["store_id", "date_of_transaction"], ["units", "sale_rows"])


# ---------------------------------------------------------------- spend by mall and year


def stream_spend_by_mall(
    spark: SparkSession, source: str, changelog: str, checkpoint: str, once: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep spend per shopping mall and invoice year current as invoices stream in."""
    invoices = read_stream(spark, source, MALL_INVOICES, files_per_trigger)
    agg = invoices.groupBy("shopping_mall", F.year("invoice_date").alias("year")).agg(
        F.sum("quantity").cast("bigint").alias("orders"),
        to_money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).alias("invoices"),
    )
    return _aggregate_to_changelog(agg, ["shopping_mall", "year"], changelog, checkpoint, once)


def run_stream_spend_by_mall(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "stream_spend_by_mall")
    changelog = f"{out_dir}/spend_by_mall_changes"
    _run(stream_spend_by_mall(spark, table_path(root, "mall_invoices"), changelog, f"{out_dir}/_checkpoint"))
    return current_totals(spark, changelog, ["shopping_mall", "year"], ["orders", "revenue", "invoices"])
