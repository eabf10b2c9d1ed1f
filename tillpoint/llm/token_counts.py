"""Counting tokens of a byte-pair vocabulary without producing their ids.

A text splits into pieces that merges never cross.  A piece starts as one
symbol per byte in a linked list; a heap holds the adjacent pairs that the
vocabulary can merge, and the pair of lowest rank (leftmost on a tie) merges
first.  The piece has as many tokens as bytes less merges.

Words repeat a lot, so each Python worker remembers the counts of a fixed number
of them.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillpoint.llm.common import read_table

# How byte-level vocabularies of this kind split a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space with the word after it: pieces never reach across the end of such a unit.
UNITS = regex.compile(r"\s*\S+|\s+")
SPACES = re.compile(r"\s\s")

REMEMBERED = 500_000
"""Words, and pieces, whose counts a worker keeps at once; above this it starts afresh."""

LONG = 100
"""Words and pieces of so many characters are not remembered."""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters.update({chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))})
    return letters


class TokenCounter:
    """Counts tokens as the vocabulary file at ``path`` splits them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        known: dict[bytes, int] = {bytes([b]): b for b in range(256)}
        self.ranks: dict[int, int] = {}
        self.joined: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (pair if isinstance(pair, list) else pair.split(" ")))
            self.joined.append(known.setdefault(left + right, len(known)))
            self.ranks[known[left] << 32 | known[right]] = rank
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.words: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def count_piece(self, piece: bytes) -> int:
        """Tokens of one piece.  The heap holds rank and place of a pair in one integer."""
        size = len(piece)
        if size < 2:
            return size
        rank_of, joined = self.ranks.get, self.joined
        symbols, after, before = list(piece), list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = [rank_of(left << 32 | right, -1) for left, right in zip(symbols, symbols[1:])]
        heap = [rank << 32 | at for at, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        ranks.append(-1)
        tokens = size
        while heap:
            lowest = heapq.heappop(heap)
            at, rank = lowest & 0xFFFFFFFF, lowest >> 32
            if ranks[at] != rank:
                continue
            tokens -= 1
            symbol = symbols[at] = joined[rank]
            gone = after[at]
            ranks[gone] = -1
            after[at] = end = after[gone]
            ranks[at] = -1
            if end < size:
                before[end] = at
                ranks[at] = found = rank_of(symbol << 32 | symbols[end], -1)
                if found >= 0:
                    heapq.heappush(heap, found << 32 | at)
            start = before[at]
            if start >= 0:
                ranks[start] = found = rank_of(symbols[start] << 32 | symbol, -1)
                if found >= 0:
                    heapq.heappush(heap, found << 32 | start)
        return tokens

    def count_unit(self, unit: str) -> int:
        """Tokens of a text in which no other text can change the pieces."""
        total = 0
        for piece in PIECES.findall(unit):
            found = self.pieces.get(piece)
            if found is None:
                found = self.count_piece(piece.encode())
                if len(piece) < LONG:
                    self.pieces[piece] = found
            total += found
        if len(self.pieces) >= REMEMBERED:
            self.pieces.clear()
        return total

    def count_word(self, word: str) -> int:
        """Tokens of a word and the one white space before it: a line break if the word starts with it, else a space."""
        found = self.count_unit(word if word[:1] == "\n" else " " + word)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if len(word) < LONG:
            self.words[word] = found
        return found

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as that one token."""
        if self.special and "<" in text and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if SPACES.search(text):
            return sum(map(self.count_unit, UNITS.findall(text)))
        first, *words = text.replace("\n", " \n").split(" ")
        counts = list(map(self.words.get, words))
        total = self.count_unit(first)
        if None in counts:
            total += sum(self.count_word(word) for word, found in zip(words, counts) if found is None)
        return total + sum(filter(None, counts))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``vocabulary`` is the path of a byte-level vocabulary file that every
    executor can open.  A NULL or empty text has 0 bytes and tokens.  Repeated
    rows each give a row; an empty table gives none.
    """
    rows = docs.select("doc_id", "text")

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(vocabulary).count
        for batch in batches:
            counts = pa.array([count(t.as_py() or "") for t in batch.column(1)], pa.int64())
            sizes = [len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), counts], ["doc_id", "n_bytes", "n_tokens"])

    schema = StructType([rows.schema["doc_id"], StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return rows.mapInArrow(count_batches, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
