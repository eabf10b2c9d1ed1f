"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the total in proportion to its weight, but never
more than ``max_epochs`` times its own size.  What a capped source leaves over
is shared among the others by weight, again and again until no share is above
its cap.  A share of 2.3 times a source's size means two whole repetitions of
every document and a third of a seeded part of them.

The part is chosen without sorting a source: documents fall into seeded
buckets, buckets are summed in a partial aggregate, and the buckets to take are
picked from at most ``BUCKETS`` sums per source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import read_table, stored

BUCKETS = 2048
"""Seeded buckets per source; a source's share is met to within one bucket's size or better."""

WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sources: DataFrame, total: float, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target`` (double) to a table of sources with ``size`` and ``weight``.

    Sources are capped at ``max_epochs`` times their size and the excess is
    reshared by weight.  Sources of size or weight 0 get 0.  Where even all caps
    together stay below ``total``, every source of positive weight gets its cap.
    Each round brings back two sums, never the sources.
    """
    cap = F.when(F.col("weight") > 0, F.col("size") * F.lit(float(max_epochs))).otherwise(F.lit(0.0))
    rate = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(rate)
        capped, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight").cast("double")))).first()
        new = (total - (capped or 0.0)) / free if free else rate
        if new <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(rate)).cast("double"))
        rate = new


def _take_buckets(sums: pd.DataFrame) -> pd.DataFrame:
    """For one source: walk its buckets in seeded order and take each that still fits."""
    first = sums.iloc[0]
    size, target = int(first["source_size"]), float(first["target"])
    whole = int(target // size) if size else 0
    left = target - whole * size
    taken = []
    for bucket, words in sorted(zip(sums["bucket"], sums["words"])):
        if 0 < words <= left + min(words, left) * 1e-9:
            taken.append(int(bucket))
            left -= words
    flags = [0] * BUCKETS
    for bucket in taken:
        flags[bucket] = 1
    rest = [(words, bucket) for bucket, words in zip(sums["bucket"], sums["words"]) if words > 0 and not flags[bucket]]
    if rest and min(rest)[0] - left < left:
        flags[min(rest)[1]] = 1
    return pd.DataFrame({"source": [first["source"]], "source_size": [size], "target": [target], "whole": [whole], "extra": [flags]})


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    ``weights`` has one row per ``source`` (NULL is a source like any other) and
    its ``weight``; documents of sources it doesn't name get no copies.
    ``share`` is the size of the mix as a share of all words.  A NULL or empty
    text has size 0 and is repeated only as often as its whole source.  The
    choice depends on the seed, the id and the text alone, so reruns agree, and
    identical rows share their fate.  Input columns with the names of the added
    ones are replaced.
    """
    base = docs.drop("size", "source_size", "target", "copies")
    sized = base.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "__bucket": F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(BUCKETS)).cast("int"),
    })
    sums = stored(sized.groupBy("source", F.col("__bucket").alias("bucket")).agg(F.sum("size").alias("words")), "bucket-sizes")
    sources = sums.groupBy("source").agg(F.sum("words").alias("size"))
    named = weights.select(F.col("source").alias("__source"), "weight")
    sources = stored(
        sources.join(named, F.col("source").eqNullSafe(F.col("__source")), "left")
        .select("source", "size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")),
        "source-sizes",
    )
    total = sources.agg(F.sum("size")).first()[0] or 0
    targets = fill_targets(sources, total * share, max_epochs).select(
        F.col("source").alias("__source"), F.col("size").alias("source_size"), "target"
    )
    plan = (
        sums.join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .select("source", "bucket", "words", "source_size", "target")
        .groupBy("source")
        .applyInPandas(_take_buckets, "source string, source_size long, target double, whole int, extra array<tinyint>")
    )
    plan = stored(plan, "mix-plan").withColumnRenamed("source", "__source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("__source")), "left").select(
        *base.columns, "size", "source_size", "target",
        (F.col("whole") + F.element_at("extra", F.col("__bucket") + 1)).cast("int").alias("copies"),
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """One row per copy that the mix takes, without the mix's own columns."""
    rows = mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("__copy", "size", "source_size", "target", "copies")


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, NULL last.

    The one ordered window holds a row per source, not per document.
    """
    sources = docs.groupBy("source").count()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % 3 + 1).alias("weight"))


def run_mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document, in words."""
    docs = read_table(spark, folder, "documents")
    mixed = mix_sources(docs.select("doc_id", "text", "source"), cycling_weights(docs))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
