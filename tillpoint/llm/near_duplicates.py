"""Groups of near-duplicate documents, found through sketches of their word shingles.

1. A document's set of five-word shingles is reduced to SetSketch registers:
   for each register the smallest of the set's exponential hash values, kept as
   its exponent to a base just above 1.  Sketches of parts merge by maximum.
2. Documents with equal sets become one class.  Registers are read in bands;
   classes that agree on a whole band meet in a bucket.
3. In every bucket the first class is compared with all others, which settles
   most of a bucket of near copies, however large it is.  Classes that are still
   apart from others of their bucket meet in an exact join on their rarest
   shingles, so no link is lost and no bucket is expanded into all its pairs.
4. A pair's similarity is first estimated from both sketches by maximum
   likelihood.  Pairs that could reach the threshold are verified on full sets.

With 32 bands of 5 registers, a pair of similarity 0.75 meets in some bucket
with a probability of 0.9998, and more similar pairs are safer still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillpoint.llm.common import connected_components, read_table, stored, union_all
from tillpoint.llm.rolling import RollingHash, mixed

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 5
BASE = 1.001
SURE_BELOW = 0.5
"""Estimates under this, over six standard errors below the threshold, need no verification."""

_random = np.random.default_rng(31)
FACTORS = _random.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_CODES = _random.integers(1, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles; a shorter text is one shingle.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(line == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])
    width = min(SHINGLE, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    return np.unique(RollingHash(line).of(starts, ends))


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row of 16-bit exponents per set."""
    found = np.empty((len(FACTORS), len(sets)), dtype=np.uint16)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= 65_536):
            size += len(sets[last])
            last += 1
        hashes = np.concatenate(sets[first:last])
        begins = np.cumsum([0, *(len(s) for s in sets[first : last - 1])])
        for number, factor in enumerate(FACTORS):
            lowest = np.minimum.reduceat(hashes * factor, begins)
            exponential = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64)
            found[number, first:last] = np.clip(np.floor(20_000 - np.log(exponential) / np.log(BASE)), 0, 65_535)
        first = last
    return np.ascontiguousarray(found.T)


def merge_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(left, right)


def estimate_similarity(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from both sketches and both sizes together.

    The registers' order and ties have probabilities that depend on the
    similarity alone once sizes are known; their log-likelihood is concave, so
    narrowing an interval finds its top.
    """
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    same = left.shape[1] - more - less
    u = left_size / (left_size + right_size)
    v = 1 - u
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        above, below = chance(u - v * j), chance(v - u * j)
        return more * np.log(above) + less * np.log(below) + same * np.log(np.clip(1 - above - below, 1e-12, 1))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        better = likelihood(a) < likelihood(b)
        low, high = np.where(better, a, low), np.where(better, high, b)
    return (low + high) / 2


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set_a", "set_b", "registers", "bands"]
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = [shingle_set(text.as_py() or b"") for text in batch.column(1)]
            some = [n for n, s in enumerate(sets) if len(s)]
            rows = registers([sets[n] for n in some]) if some else np.zeros((0, BANDS * ROWS), dtype=np.uint16)
            keys = (mixed(rows.reshape(-1, BANDS, ROWS) * BAND_CODES + BAND_CODES[:, ::-1]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            sketches, bands = [None] * len(sets), [None] * len(sets)
            for place, n in enumerate(some):
                sketches[n], bands[n] = rows[place].tobytes(), keys[place]
            digest = lambda f: pa.array([int(f(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), digest(lambda s: s), digest(lambda s: mixed(~s)),
                pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
            ], names)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Set size, digest of the set, registers and band keys of every document."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(_sketch, "doc_id long, n_shingles long, set_a long, set_b long, registers binary, bands array<long>")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sets = [shingle_set(text.as_py() or b"").view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


@F.pandas_udf(DoubleType())
def estimated(left: pd.Series, right: pd.Series, left_size: pd.Series, right_size: pd.Series) -> pd.Series:
    rows = lambda column: np.frombuffer(b"".join(column), dtype=np.uint16).reshape(len(column), -1)
    return pd.Series(estimate_similarity(rows(left), rows(right), left_size.to_numpy(float), right_size.to_numpy(float)))


def _verified(pairs: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda end: sketches.select(F.col("id").alias(end), F.col("registers").alias(f"r{end}"), F.col("n_shingles").alias(f"n{end}"))
    able = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * F.least("na", "nb") >= PERCENT * F.greatest("na", "nb"))
    able = able.where(estimated("ra", "rb", "na", "nb") >= SURE_BELOW).select("a", "b")
    able = stored(able, "candidate-pairs")
    side = lambda end: sets.select(F.col("id").alias(end), F.col("shingles").alias(f"s{end}"))
    both = F.size(F.array_intersect("sa", "sb"))
    close = 100 * both >= PERCENT * (F.size("sa") + F.size("sb") - both)
    return able.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b")


def _close_pairs(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs from different components that may be similar, by an exact prefix join on their rarest shingles.

    Shingles that no other class has come first in a class's order of rarity, so
    a class with many of its own has no room left for enough common ones.
    """
    shingles = sets.join(apart, "id").select("id", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    by_class = Window.partitionBy("id")
    ranked = shingles.join(common, "shingle").withColumn("own", F.col("size") - F.count("*").over(by_class))
    ranked = ranked.withColumn("at", F.col("own") + F.row_number().over(by_class.orderBy("times", "shingle")))
    ranked = stored(ranked.where(100 * (F.col("size") - F.col("at") + 1) >= PERCENT * F.col("size")), "rare-shingles")
    a, b = ranked.alias("a"), ranked.alias("b")
    room = 1 + F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    able = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    able = able & (room * (100 + PERCENT) >= PERCENT * (F.col("a.size") + F.col("b.size")))
    return a.join(b, able).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def find_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    at least 0.75; a component is all that links reach, named by its smallest
    ``doc_id``, which alone is kept.  Documents without words (NULL or empty
    texts) and rows without an id are linked with nothing and kept.  Rows that
    share an id are taken for one document.
    """
    sketched = stored(sketch_documents(docs), "sketches")
    full = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("id"))
    copies = stored(full.select("doc_id", "set_a", "set_b", "n_shingles").join(classes, ["set_a", "set_b", "n_shingles"]).select("doc_id", "id"), "set-classes")
    heads = full.join(copies.where("doc_id = id").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    entries = heads.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(entries.join(shared.select("bucket"), "bucket"), "buckets")
    near = members.select("id").distinct()
    sketches = stored(heads.withColumnRenamed("doc_id", "id").join(near, "id", "left_semi").select("id", "registers", "n_shingles").dropDuplicates(["id"]), "near-sketches")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    sets = stored(texts.join(near, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")

    links = [copies.where("doc_id <> id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))]
    first = members.groupBy("bucket").agg(F.min("id").alias("a"))
    pairs = members.join(first, "bucket").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    links.append(stored(_verified(pairs, sketches, sets), "links"))
    labels = stored(connected_components(union_all(links)), "components")
    named = members.join(labels, F.col("id") == F.col("node"), "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    split = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = stored(named.join(split, "bucket").select("id", "component").distinct(), "open-classes")
    more = stored(_verified(_close_pairs(apart, sets), sketches, sets), "links")
    if not more.isEmpty():
        labels = stored(connected_components(union_all([*links, more])), "components")
    result = sketched.select("doc_id", "n_shingles").join(labels, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """The documents of which no similar one with a smaller id is linked to them, with their own columns."""
    gone = find_groups(docs).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("__gone"), "left_anti")


def run_find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return find_groups(read_table(spark, folder, "documents"))
