"""Removing long passages that occur more than once anywhere in a corpus.

Suffixes are compared by prefix doubling.  Instead of one suffix per byte there
is one per anchor: the place of the smallest short hash in a sliding stretch of
text.  Equal passages have equal anchors at equal offsets, so none is missed,
and there are some seventy times fewer suffixes to shuffle.

1. Every anchored suffix gets a rank for its first 64 bytes.  Spark brings equal
   ranks together; suffixes of a unique rank are dropped.
2. The others are ranked anew with the next 64 bytes, then the next 128, until
   ranks cover what every passage of the threshold's length has after its anchor.
3. An anchor stands for a row of neighbouring windows of the threshold's length.
   If all the text they cover occurs twice, all of them do.  Only where
   repetitions begin or end are windows compared one by one.

Equality is that of 64-bit hashes.  A rank shared by many suffixes is counted in
partial aggregates and never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import Steps, read_table, stored
from tillpoint.llm.rolling import RollingHash

BLOCKS = (0, 64, 128, 256)
"""Bytes after the anchor at which ranks are refined."""

GRAM = 16
PLACE = np.uint64(2**31 - 1)


def anchors(text: np.ndarray, sums: RollingHash, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` bytes, with the first and last window that each one stands for."""
    stretch = length - BLOCKS[-1] + 1
    windows = len(text) - length + 1
    if windows < 1:
        return (np.zeros(0, dtype=np.int64),) * 3
    places = np.arange(windows + stretch - 1)
    lowest = sums.of(places, places + GRAM) & ~PLACE | places.astype(np.uint64)
    width = 1
    while 2 * width <= stretch:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:windows], lowest[stretch - width :][:windows])
    anchor = (lowest & PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[first], first, np.append(first[1:], windows) - 1


def _suffixes(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                parts = []
                for key, text in zip(*whole.slice(at, 500).columns):
                    text = np.frombuffer(text.as_py() or b"", dtype=np.uint8)
                    if len(text) < length:
                        continue
                    sums = RollingHash(text)
                    anchor, first, last = anchors(text, sums, length)
                    blocks = [sums.of(anchor + a, anchor + b) for a, b in zip(BLOCKS, BLOCKS[1:])]
                    parts.append((np.full(len(anchor), key.as_py()), first, last, *blocks, sums.of(first, last + length)))
                if parts:
                    columns = [np.concatenate(column) for column in zip(*parts)]
                    kinds = [np.int64, np.int32, np.int32, np.int64, np.int32, np.int32, np.int64]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], SUFFIX_COLUMNS)

    return find


SUFFIX_COLUMNS = ["doc", "first", "last", "rank", "next_1", "next_2", "reach"]


def _windows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, ranges in zip(*batch.columns):
                sums = RollingHash(np.frombuffer(text.as_py(), dtype=np.uint8))
                starts = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges.as_py()]))
                codes = sums.of(starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), key.as_py())), pa.array(starts.astype(np.int32)), pa.array(codes)], ["doc", "first", "code"])

    return find


def _more_than_once(rows: DataFrame, column: str) -> DataFrame:
    return rows.join(rows.groupBy(column).count().where("count > 1").select(column), column, "left_semi")


def _spans(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("__text"), batch.column("ranges")):
                text, spans = text.as_py() or b"", []
                for first, last in sorted((r["first"], r["last"] + length) for r in ranges.as_py() or []):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], last)
                    else:
                        spans.append([first, last])
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(text), [{"start": a, "end": b} for a, b in spans], rest))
            sizes, spans, rests = zip(*rows) if rows else ([], [], [])
            kept = {name: batch.column(name) for name in batch.schema.names if name not in ("__text", "ranges")}
            yield pa.RecordBatch.from_arrays([
                *kept.values(), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(rests, pa.binary()),
            ], [*kept, "n_bytes", "spans", "rest"])

    return cut


def find_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``spans`` to remove and the ``rest`` of the text as UTF-8 bytes.

    A byte is removed if a stretch of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another; overlaps count.  A NULL text
    is empty; a text shorter than ``length`` stays whole.  Every one of several
    equal texts goes, so nothing depends on the order of documents.
    """
    if length < BLOCKS[-1] + GRAM:
        raise ValueError(f"length must be at least {BLOCKS[-1] + GRAM} bytes")
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(key.alias("doc"), F.col("text").cast("binary").alias("text"))
    schema = "doc long, first int, last int, rank long, next_1 int, next_2 int, reach long"
    steps = Steps()
    live = steps.store("suffixes", texts.mapInArrow(_suffixes(length), schema))
    last = "suffixes"
    for block in ("next_1", "next_2"):
        live = _more_than_once(live, "rank").withColumn("rank", F.xxhash64("rank", block)).drop(block)
        live = steps.store(f"suffixes-{block}", live)
        steps.drop(last)
        last = f"suffixes-{block}"
    live = steps.store("repeated-suffixes", _more_than_once(live, "rank"))
    steps.drop(last)

    reaches = live.groupBy("rank", "reach").agg(F.count("*").alias("times"), F.min(F.struct("doc", "first", "last")).alias("one"))
    reaches = stored(reaches, "reaches")
    whole = live.join(reaches.where("times > 1").select("rank", "reach"), ["rank", "reach"], "left_semi").select("doc", "first", "last")
    # A class with a reach of its own is compared window by window, one suffix for each different reach.
    edges = reaches.join(reaches.where("times = 1").select("rank").distinct(), "rank", "left_semi").select("one.*")
    ranges = edges.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    windows = texts.where(F.octet_length("text") >= length).join(ranges, "doc").mapInArrow(_windows(length), "doc long, first int, code long")
    windows = stored(windows, "edge-windows")
    single = _more_than_once(windows, "code").select("doc", "first", F.col("first").alias("last"))
    removed = whole.union(single).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    rows = docs.select("doc_id", key.alias("doc"), F.col("text").cast("binary").alias("__text")).join(removed, "doc", "left").drop("doc")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_spans(length), f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, rest binary")


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")
    )
