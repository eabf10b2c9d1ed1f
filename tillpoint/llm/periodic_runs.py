"""Stretches of a text that repeat a few words over and over, and the text without the repetitions.

A run is a stretch of words with a smallest period: words that far apart are
equal, and no neighbouring word continues the pattern.  Runs are found through
suffix trees of the words and of their reversal.  A tour of a tree gives the
order of all suffixes and, with a table of minima, the length of the common
extension of any two positions in constant time.  Every run contains a Lyndon
word that reaches from a position to the next smaller suffix, in the order of
the words or in the opposite one.  Each such word is extended in both
directions; where that covers it often enough, it is a run.

Words of a run occur in it as often as it repeats.  A text is therefore first cut at
words that are too rare, again and again, and trees are only built for what remains.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MIN_WORDS = 6
"""Words that a run has at least."""

MIN_REPEATS = 4
"""Times that a run holds its period at least."""

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.fieldNames()]))


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers above 0; 0 ends the text and sorts before all others."""

    def __init__(self, symbols: Sequence[int]) -> None:
        self.text = text = [*symbols, 0]
        self.width = width = max(text) + 1
        size = len(text)
        self.starts, self.ends = starts, ends = [0], [0]
        self.origins = origins = [0]  # of every node, a suffix that passes it
        self.edges = edges = {}  # node * width + first symbol: child
        links = [0]
        node = edge = length = pending = 0
        for at, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = at
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(at)
                    ends.append(size)
                    origins.append(at - pending + 1)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    begin = starts[child]
                    span = ends[child] - begin
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[begin + length] == symbol:
                        if unlinked:
                            links[unlinked] = node
                        length += 1
                        break
                    inner = len(starts)
                    edges[key] = inner
                    edges[inner * width + symbol] = inner + 1
                    edges[inner * width + text[begin + length]] = child
                    starts[child] = begin + length
                    starts += (begin, at)
                    ends += (begin + length, size)
                    origins += (origins[child], at - pending + 1)
                    links += (0, 0)
                    if unlinked:
                        links[unlinked] = inner
                    unlinked = inner
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1

    def tour(self, opposite: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, and the depth at which the tour turns between each and the one before.

        ``opposite`` sorts the symbols the other way round; the end stays first.
        """
        parents, symbols = np.divmod(np.fromiter(self.edges.keys(), np.int64, len(self.edges)), self.width)
        if opposite:
            symbols = np.where(symbols > 0, self.width - symbols, 0)
        # A node's children stand together, the first of them last, as a stack needs them.
        sort = np.argsort(parents * self.width - symbols)
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))[sort]
        bounds = np.searchsorted(parents[sort], np.arange(len(self.starts) + 1)).tolist()
        origins = np.array(self.origins)
        depths, above = np.array(self.ends) - origins, np.zeros(len(self.starts), dtype=np.int64)
        above[children] = depths[parents[sort]]
        children, leaves, turns, stack = children.tolist(), [], [], [0]
        while stack:
            node = stack.pop()
            turns.append(node)
            low, high = bounds[node], bounds[node + 1]
            while low < high:
                high -= 1
                if low < high:
                    stack += children[low:high]
                node = children[high]
                low, high = bounds[node], bounds[node + 1]
            leaves.append(node)
        return origins[leaves], above[turns]


class CommonExtension:
    """Length of the longest common prefix of any two suffixes, for whole arrays of pairs."""

    def __init__(self, order: np.ndarray, turns: np.ndarray) -> None:
        self.ranks = np.empty(len(order), dtype=np.int64)
        self.ranks[order] = np.arange(len(order))
        self.minima = [turns]
        step = 1
        while 2 * step <= len(turns):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.ranks[one], self.ranks[other]) + 1, np.maximum(self.ranks[one], self.ranks[other])
        levels = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for level in np.unique(levels):
            here = levels == level
            table = self.minima[level]
            found[here] = np.minimum(table[low[here]], table[high[here] - (1 << int(level)) + 1])
        return found


def _next_smaller(ranks: list[int]) -> list[int]:
    """For every suffix but the last (the end alone), the next one that sorts before it."""
    following = [0] * len(ranks)
    for at in range(len(ranks) - 2, -1, -1):
        after = at + 1
        while ranks[after] > ranks[at]:
            after = following[after]
        following[at] = after
    return following[:-1]


def runs_of(symbols: Sequence[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and then period; ``min_repeats`` is 2 or more."""
    size = len(symbols)
    tree = SuffixTree(symbols)
    order, turns = tree.tour()
    ahead = CommonExtension(order, turns)
    back = CommonExtension(*SuffixTree(symbols[::-1]).tour())
    opposite = np.empty(size + 1, dtype=np.int64)
    opposite[tree.tour(opposite=True)[0]] = np.arange(size + 1)
    found = set()
    starts = np.arange(size)
    for ranks in (ahead.ranks, opposite):
        ends = np.array(_next_smaller(ranks.tolist()))
        periods = ends - starts
        first = starts - back.of(size - starts, size - ends)
        lengths = ends + ahead.of(starts, ends) - first
        right = lengths >= np.maximum(min_words, min_repeats * periods)
        found.update(zip(first[right].tolist(), lengths[right].tolist(), periods[right].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: list[bytes], offset: int, min_words: int, min_repeats: int) -> Iterator[tuple[int, list[bytes]]]:
    """The stretches that can hold runs: each of their words occurs in them as often as a run repeats."""
    waiting = [(offset, words)]
    while waiting:
        offset, words = waiting.pop()
        if len(words) < min_words:
            continue
        common = {word for word, n in Counter(words).items() if n >= min_repeats}
        marks = bytes(map(common.__contains__, words))
        if 0 not in marks:
            yield offset, words
            continue
        for part in re.finditer(b"\x01{%d,}" % min_words, marks):
            waiting.append((offset + part.start(), words[part.start() : part.end()]))


def collapse(text: bytes, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a whole UTF-8 text, and its words without those that a run repeats."""
    words = text.split()
    runs = []
    for offset, part in _stretches(words, 0, min_words, min_repeats):
        numbers = {word: number for number, word in enumerate(dict.fromkeys(part), 1)}
        runs += [(offset + start, *rest) for start, *rest in runs_of([numbers[word] for word in part], min_words, min_repeats)]
    if runs:
        runs.sort(key=lambda run: (run[0], run[2]))
        repeated = bytearray(len(words))
        for start, length, period in runs:
            repeated[start + period : start + length] = b"\x01" * (length - period)
        words = [word for word, drop in zip(words, repeated) if not drop]
    return runs, b" ".join(words)


def find_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The columns ``keep`` of every document, its ``runs`` and its ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0.  A run has at least
    ``min_words`` words and ``min_repeats`` times its period; the words after its first
    period are missing from ``collapsed``, whose words are joined by single spaces.
    A NULL, empty or blank text has no runs and collapses to an empty text.  Texts
    of any length are taken whole.  Repeated rows stay; an empty table gives no rows.
    Columns called ``runs`` or ``collapsed`` are replaced.
    """
    keep = [name for name in keep if name not in ("runs", "collapsed")]
    rows = docs.select(*keep, F.col("text").cast("binary").alias("__text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [collapse(text.as_py() or b"", min_words, min_repeats) for text in batch.column(batch.num_columns - 1)]
            runs = pa.array([[dict(zip(RUN.fieldNames(), run)) for run in runs] for runs, _ in found], _ARROW_RUNS)
            texts = pa.array([text.decode("utf-8", "replace") for _, text in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], runs, texts], schema.fieldNames())

    return rows.mapInArrow(read, schema)


def describe_runs(found: DataFrame) -> DataFrame:
    """One line per document of ``find_runs``: number of runs, the strongest one, and hashes of all runs and of the text.

    The strongest run repeats its period most often, counting parts; of equal ones the
    first by start and period counts.  Its columns are NULL where there is no run.
    """
    stronger = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    strongest = F.reduce("runs", F.get("runs", F.lit(0)), stronger)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    listed = found.withColumns({"__best": strongest, "__lines": F.concat_ws("", F.transform("runs", line))})
    return listed.select(
        *[name for name in found.columns if name not in ("runs", "collapsed")],
        F.size("runs").cast("long").alias("n_runs"), "__best.start", "__best.length", "__best.period",
        F.expr("1000 * __best.length div __best.period").alias("exponent_milli"),
        F.sha2("__lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
