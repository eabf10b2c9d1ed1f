"""Shared-folder helpers: where jobs cut lineage and write their own tables.

Jobs that materialize intermediate results (checkpoints, staging copies,
report tables, streaming progress) write under the folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be shared storage on a cluster,
so a missing setting is an error there; only a local session falls back to a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so checkpoints survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillpoint-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tillpoint/{name}-{uuid.uuid4().hex[:12]}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a setting of the session for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_stored(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back; its shuffle files go once it is written."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps then read files every executor sees, so a lost executor costs
    a re-read and not a recomputation of what came before.
    """
    return write_stored(df, run_dir(df.sparkSession, name))
