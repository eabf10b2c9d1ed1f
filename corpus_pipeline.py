"""From raw documents to training shards, in stages that each run over all that the one before kept.

Every stage takes the session, the documents so far and the folder of tables,
and returns documents with the same columns; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import read_table, stored
from tillpoint.llm.decontamination import remove_contaminated
from tillpoint.llm.mixing import cycling_weights, mix_sources, repeated
from tillpoint.llm.near_duplicates import keep_representatives
from tillpoint.llm.quality import filter_quality
from tillpoint.llm.sharding import assign_shards


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the base rules or lie far outside their source's habits."""
    return filter_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_representatives(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the folder's ``benchmark`` table."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until sources have their target weights."""
    rows = docs.select(F.struct("*").alias("__row"), "doc_id", "text", "source")
    return repeated(mix_sources(rows, cycling_weights(docs))).select("__row.*")


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every document."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
