"""Loading raw batches into tables: declared schema, load-once batches, validation reports.

A batch is appended at most once.  Each batch is written into its own
``batch_id=`` partition with dynamic partition overwrite, so re-running a
batch (for example after a failure between the write and the ledger update)
rewrites the same files instead of adding rows; a small ledger of loaded
batch ids lets a repeated load skip the work entirely.

Files of a growing folder are loaded by ``load_new_files``.  It notes which files form a
batch before it loads them.  A load that stopped midway is therefore repeated with the
same files, whatever has arrived since.

Row-level checks are collected with ``DataFrame.observe`` during the write
itself, so a validation report costs no extra pass over the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tillpoint.functions.money import parse_money
from tillpoint.operators.relational import broadcast_if_small
from tillpoint.sources.tables import ensure_table

LEDGER = "_batches"
FILES = "_files"
REPORTS = "_reports"

FILES_PER_PARTITION = 4
"""Files that one batch adds to a table partition at most."""

FILES_PER_BATCH = 1000
"""New files that are loaded at once."""

_FILE = StructType([
    StructField("file_path", StringType()), StructField("file_size", LongType()), StructField("file_modification_time", TimestampType()),
])
_NOTED = StructType([*_FILE.fields, StructField("batch_id", StringType())])

_LEDGER_SCHEMA = StructType(
    [StructField("batch_id", StringType(), False), StructField("loaded_at", TimestampType(), False)]
)


def load_new_files(
    spark: SparkSession, path: str, schema: StructType, table: str, load: Callable[[DataFrame, str], object]
) -> list[str]:
    """Load the Parquet files under ``path`` that ``table`` doesn't have yet; returns the batches loaded.

    ``load`` gets the rows of some files and the id of their batch, and has to append them by
    ``append_batch_once``.  A file is known by its path, size and time of change, so a
    new file under an old name is loaded as well.  One load at a time is assumed.
    """
    facts = {f.name: F.col(f"_metadata.{f.name}") for f in _FILE.fields}
    rows = spark.read.schema(schema).parquet(path)
    there = rows.select(*[c.alias(name) for name, c in facts.items()]).distinct()
    noted = f"{table}/{FILES}"
    ensure_table(spark, noted, _NOTED)
    ensure_table(spark, f"{table}/{LEDGER}", _LEDGER_SCHEMA)

    def load_batch(batch_id: str) -> None:
        files = spark.read.schema(_NOTED).parquet(noted).where(F.col("batch_id") == batch_id)
        paths = [row.file_path for row in files.select("file_path").collect()]
        # The list of paths keeps Spark from opening other files; the join leaves out files that were replaced since.
        chosen = rows.where(facts["file_path"].isin(paths)).select("*", *[c.alias(f"__{name}") for name, c in facts.items()])
        files = files.select(*[F.col(name).alias(f"__{name}") for name in facts])
        load(chosen.join(F.broadcast(files), files.columns, "left_semi").select(*schema.fieldNames()), batch_id)

    started = spark.read.schema(_NOTED).parquet(noted).select("batch_id").distinct()
    done = spark.read.schema(_LEDGER_SCHEMA).parquet(f"{table}/{LEDGER}").select("batch_id")
    loaded = [row.batch_id for row in started.join(done, "batch_id", "left_anti").collect()]
    for batch_id in loaded:
        load_batch(batch_id)
    while True:
        known = spark.read.schema(_NOTED).parquet(noted).drop("batch_id")
        new = there.join(known, list(facts), "left_anti").orderBy("file_path").limit(FILES_PER_BATCH).collect()
        if not new:
            return loaded
        loaded.append(uuid.uuid4().hex[:16])
        spark.createDataFrame([(*row, loaded[-1]) for row in new], _NOTED).coalesce(1).write.mode("append").parquet(noted)
        load_batch(loaded[-1])


def batch_loaded(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether ``batch_id`` is recorded in the table's ledger."""
    try:
        ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(f"{table}/{LEDGER}")
        return ledger.filter(F.col("batch_id") == batch_id).limit(1).count() > 0
    except AnalysisException:
        return False


def _record_batch(spark: SparkSession, table: str, batch_id: str) -> None:
    row = [(batch_id, datetime.now(timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, _LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/{LEDGER}")


def write_report(spark: SparkSession, table: str, name: str, batch_id: str, metrics: dict) -> DataFrame:
    keys = sorted(metrics)
    schema = StructType([StructField("batch_id", StringType(), False)] + [
        StructField(k, LongType(), True) for k in keys
    ])
    report = spark.createDataFrame([(batch_id, *[metrics[k] for k in keys])], schema)
    path = f"{table}/{REPORTS}/{name}/batch_id={batch_id}"
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_batch_once(
    df: DataFrame,
    table: str,
    batch_id: str,
    partition_by: Sequence[tuple[str, Column]] = (),
    checks: dict[str, Column] | None = None,
    keep: Sequence[str] | None = None,
    report: Callable[[dict], object] | None = None,
) -> tuple[bool, dict]:
    """Append ``df`` to the Parquet table at ``table`` as one batch, unless already loaded.

    ``partition_by`` holds (name, column) pairs added as partition columns; ``checks`` are
    named boolean row conditions whose true-counts are observed during the
    write; ``keep`` names the columns written (all by default).  ``report`` gets
    the counts once the rows are written and before the batch is recorded, so
    a recorded batch always has its report.  Returns (loaded, counts), loaded
    False when the batch was skipped.
    """
    spark = df.sparkSession
    ensure_table(spark, f"{table}/{LEDGER}", _LEDGER_SCHEMA)
    if batch_loaded(spark, table, batch_id):
        return False, {}
    out = df.withColumns(_named(partition_by))
    out = out.withColumn("batch_id", F.lit(batch_id))
    counts: dict = {}
    obs = None
    if checks:
        obs = Observation(f"checks_{batch_id}")
        out = out.observe(obs, *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in checks.items()])
    parts = [*_named(partition_by).keys(), "batch_id"]
    if keep is not None:
        out = out.select(*keep, *parts)
    if partition_by:
        # One partition's rows meet in a few tasks, so it gets a few files; a busy one still spreads.
        spread = F.pmod(F.xxhash64(*out.columns), F.lit(FILES_PER_PARTITION))
        out = out.repartition(*[F.col(name) for name, _ in partition_by], spread)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(table)
    )
    if obs is not None:
        counts = dict(obs.get)
    if report is not None:
        report(counts)
    _record_batch(spark, table, batch_id)
    return True, counts


def _named(cols: Sequence[tuple[str, Column]]) -> dict[str, Column]:
    return {name: c for name, c in cols}


def read_batches(
    spark: SparkSession, table: str, schema: StructType, partition_cols: StructType | None = None, batch_id: str | None = None
) -> DataFrame:
    """Read a batch-partitioned table, or one batch of it, with its declared columns only."""
    extra = list(partition_cols.fields) if partition_cols else []
    full = StructType([*schema.fields, *extra, StructField("batch_id", StringType(), True)])
    rows = spark.read.schema(full).parquet(table)
    if batch_id is not None:
        rows = rows.filter(F.col("batch_id") == batch_id)
    return rows.select(*schema.fieldNames())


def unknown_id(facts: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the fact's ``key`` matches no row of ``dim`` (NULL never matches)."""
    known = dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(False))
    joined = facts.join(broadcast_if_small(known), key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(True)))


def unreadable_price_rows(products: DataFrame) -> DataFrame:
    """Product rows whose non-NULL cost or price text does not parse as money."""
    bad_cost = F.col("product_cost").isNotNull() & parse_money("product_cost").isNull()
    bad_price = F.col("product_price").isNotNull() & parse_money("product_price").isNull()
    return products.filter(bad_cost | bad_price)
