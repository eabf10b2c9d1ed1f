"""Finding benchmark items that occur verbatim in a corpus, and removing the documents they are in.

Each batch of documents is a shard with a suffix array of its own: the places
where a benchmark window could start, sorted by the words that follow.  Every
benchmark suffix is looked up in it by binary search.  Neighbouring hits of an
item join to its longest verbatim matches, each with its place in the document.

Documents never move: a shard is searched where it is read.  The benchmark is
sent out in blocks of at most ``BLOCK_BYTES`` of text, one pass per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillpoint.llm.common import read_table

WINDOW = 10
"""Consecutive words that make a match; a shorter item must occur as a whole."""

BLOCK_BYTES = 8_000_000

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Byte table that lower-cases A-Z and blanks every ASCII byte that belongs to no word."""

MATCHES = ArrayType(StructType([StructField("item", LongType()), StructField("start", LongType()), StructField("words", LongType())]))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class BenchmarkSuffixes:
    """All suffixes of a block of items, cut to the window, ready to be looked up."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.ids: dict[bytes, int] = {}
        rows, self.items, lengths, places, place = [], [], [], [], 0
        for item, text in items:
            numbers = [self.ids.setdefault(word, len(self.ids) + 1) for word in words_of(text)]
            width = min(WINDOW, len(numbers))
            for start in range(len(numbers) - width + 1 if numbers else 0):
                rows.append(numbers[start : start + width] + [0] * (WINDOW - width))
                self.items.append(item)
                lengths.append(width)
                places.append(place + start)
            place += len(numbers) + 1
        table = np.array(rows, dtype=np.uint32).reshape(-1, WINDOW)
        self.lengths, self.places = np.array(lengths, dtype=np.int64), np.array(places, dtype=np.int64)
        self.low = _as_keys(table)
        self.high = _as_keys(np.where(np.arange(WINDOW) < self.lengths[:, None], table, np.uint32(0x10FFFF)))
        self.shortest = int(self.lengths.min()) if rows else 0

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length in words and suffix number of every maximal match in a shard's word numbers.

        Number 0 stands for words that no item has and for the ends of documents.
        """
        none = np.zeros(0, dtype=np.int64)
        if not self.shortest or not len(numbers):
            return none, none, none
        ends = np.append(np.flatnonzero(numbers == 0), len(numbers))
        run = ends[np.searchsorted(ends, np.arange(len(numbers)))] - np.arange(len(numbers))
        starts = np.flatnonzero(run >= self.shortest)
        padded = np.append(numbers, np.zeros(WINDOW, dtype=np.uint32))
        keys = _as_keys(padded[starts[:, None] + np.arange(WINDOW)])
        order = np.argsort(keys)
        suffixes, keys = starts[order], keys[order]
        first, last = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        counts = last - first
        which = np.repeat(np.arange(len(counts)), counts)
        at = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)]
        # Hits of successive suffixes at successive words are one longer match.
        order = np.lexsort((at, at - self.places[which]))
        at, which = at[order], which[order]
        line = at - self.places[which]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        finish = np.append(begin[1:], len(at)) - 1 if len(at) else begin
        return at[begin], at[finish] + self.lengths[which[finish]] - at[begin], which[begin]


def _as_keys(table: np.ndarray) -> np.ndarray:
    """Rows of word numbers as fixed-width keys that sort and compare number by number."""
    return np.ascontiguousarray(table, dtype=np.uint32).view(f"<U{WINDOW}").ravel()


def covered(matches: list[dict]) -> int:
    """Words inside any match."""
    total = end = 0
    for start, words in sorted((m["start"], m["words"]) for m in matches):
        total += max(0, start + words - max(start, end))
        end = max(end, start + words)
    return total


def _search(items: list[tuple[int, bytes]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    suffixes = BenchmarkSuffixes(items)
    number = suffixes.ids.get
    for batch in batches:
        shard, offsets = [], [0]
        sizes = []
        for text in batch.column("__text"):
            words = words_of(text.as_py() or b"")
            shard.append(np.fromiter(map(number, words, repeat(0)), dtype=np.uint32, count=len(words)))
            shard.append(np.zeros(1, dtype=np.uint32))
            sizes.append(len(words))
            offsets.append(offsets[-1] + len(words) + 1)
        found = [known or [] for known in batch.column("matches").to_pylist()]
        starts, lengths, which = suffixes.find(np.concatenate(shard) if shard else np.zeros(0, dtype=np.uint32))
        docs = np.searchsorted(offsets, starts, "right") - 1
        for doc, start, words, suffix in zip(docs.tolist(), starts.tolist(), lengths.tolist(), which.tolist()):
            found[doc].append({"item": suffixes.items[suffix], "start": start - offsets[doc], "words": words})
        columns = dict(zip(batch.schema.names, batch.columns)) | {
            "n_words": pa.array(sizes, pa.int64()),
            "n_hit": pa.array(list(map(covered, found)), pa.int64()),
            "matches": pa.array(found, pa.list_(pa.struct([("item", pa.int64()), ("start", pa.int64()), ("words", pa.int64())]))),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def find_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, with its ``n_words``, ``n_hit`` and ``matches``.

    ``matches`` lists the maximal verbatim matches: the item's id, the first
    word in the document (from 0) and the number of words.  ``n_hit`` counts the
    words inside any of them.  Texts without words, NULL ones included, match
    nothing; an item of fewer words than the window matches as a whole.
    Repeated items count once.  Either table may be empty.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    rows = docs.select(*keep, F.col("text").cast("binary").alias("__text")).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "matches": F.lit(None).cast(MATCHES)
    })
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema.fields])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast([(row.item_id, bytes(row.text)) for row in part.collect()])
        rows = rows.mapInArrow(lambda batches, sent=sent: _search(sent.value, batches), schema)
    return rows.drop("__text")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any match, with their own columns and nothing else."""
    rows = docs.select(F.struct("*").alias("__row"), "text")
    return find_matches(rows, benchmark, ["__row"]).where("n_hit = 0").select("__row.*")


def run_find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each document they are."""
    found = find_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item"].cast("string")), lambda i: i.isNotNull())))
    return found.withColumn("items", items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0)).alias("longest_match"),
    )
