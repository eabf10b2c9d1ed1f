"""Helpers shared by the corpus operators: reading tables and files, cutting lineage, linking groups."""

from __future__ import annotations

from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators.components import connected_components
from tillpoint.session import run_dir, stored, write_stored

__all__ = ["Steps", "connected_components", "file_system", "read_table", "stored", "union_all"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it, for files that tasks read and write themselves."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.FileSystem.from_uri("file:///" + (rest or path).lstrip("/"))
    # Cluster settings name S3 by the scheme of the Hadoop client.
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)


class Steps:
    """Results of a job's steps in the shared folder, each deleted once no later step reads it.

    A step that is read by the next one may go when that one is complete: after
    the loss of an executor, tasks read the newer files.
    """

    def __init__(self) -> None:
        self.folders: dict[str, str] = {}

    def store(self, name: str, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write a step under a name that this job hasn't used yet, and read it back."""
        if name in self.folders:
            raise ValueError(f"step {name} is stored already")
        self.folders[name] = run_dir(df.sparkSession, name)
        return write_stored(df, self.folders[name], compression)

    def drop(self, *names: str) -> None:
        """Delete the files of steps that nothing reads any more."""
        for name in names:
            store, folder = file_system(self.folders.pop(name))
            store.delete_dir(folder)


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
