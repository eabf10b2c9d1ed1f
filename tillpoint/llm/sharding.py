"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming the next free slot of its
order, until the table is full.  Slots are therefore shared out evenly (any two
shards differ by one slot at most), and a shard that is added or removed moves
few documents besides its own.

A document's key is hashed to a slot, and a broadcast of the table names the
shard: one constant-time lookup per row and no shuffle.  The broadcast has
``table_size`` rows whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import read_table

TABLE_SIZE = 65_537
"""Slots of the lookup table; a prime, about a thousand per shard by default."""

MAX_TABLE_SIZE = 10_000_019
"""Largest table that is broadcast."""


def lookup_table(shards: int, table_size: int = TABLE_SIZE) -> list[int]:
    """The shard that owns each slot."""
    if not 0 < shards <= table_size <= MAX_TABLE_SIZE:
        raise ValueError(f"shards must be between 1 and table_size, and table_size {MAX_TABLE_SIZE} at most")
    if table_size < 2 or any(table_size % d == 0 for d in range(2, int(table_size**0.5) + 1)):
        raise ValueError("table_size must be prime, so that every order of preference reaches all slots")
    nexts, steps = [], []
    for shard in range(shards):
        digest = hashlib.blake2b(f"shard-{shard}".encode(), digest_size=16).digest()
        nexts.append(int.from_bytes(digest[:8], "big") % table_size)
        steps.append(int.from_bytes(digest[8:], "big") % (table_size - 1) + 1)
    owner = [-1] * table_size
    for turn in range(table_size):
        shard = turn % shards
        slot = nexts[shard]
        while owner[slot] >= 0:
            slot = (slot + steps[shard]) % table_size
        owner[slot] = shard
        nexts[shard] = (slot + steps[shard]) % table_size
    return owner


def assign_shards(
    docs: DataFrame, shards: int = 64, key: str = "doc_id", spare_key: str = "text", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``shard`` (int, 0 to ``shards`` - 1) to every row.

    Rows with equal keys share a shard.  Rows without a key are placed by
    ``spare_key``, so they spread as well; rows with neither share one shard.
    An input column named ``shard`` is replaced.  An empty table stays empty.
    """
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, table_size)))), ",").cast("array<int>")
    table = docs.sparkSession.range(table_size).select(
        F.col("id").alias("__slot"), F.element_at(owners, (F.col("id") + 1).cast("int")).alias("shard")
    )
    place = F.pmod(F.xxhash64(F.coalesce(F.col(key).cast("string"), F.col(spare_key).cast("string"))), F.lit(table_size))
    rest = docs.drop("shard")
    return rest.withColumn("__slot", place).join(F.broadcast(table), "__slot").select(*rest.columns, "shard")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Write placed rows as one folder per shard, each of ``files_per_shard`` files at most."""
    part = F.pmod(F.xxhash64(*[c for c in placed.columns if c != "shard"]), F.lit(files_per_shard))
    count = placed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed.repartition(int(count), "shard", part).write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the shard each one belongs to."""
    return assign_shards(read_table(spark, folder, "documents"))
