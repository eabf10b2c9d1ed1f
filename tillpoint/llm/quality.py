"""Quality rules whose thresholds follow the data.

A few measures are taken of every document.  Mergeable quantile sketches of
them, one per language and source, give each group its own upper limits, so a
source of tables or of verse is judged by its own habits and not by a cutoff
made for news.  A document is rejected when it breaks a fixed base rule or lies
far beyond its group's usual range.

Sketches are built in partial aggregates and merged, so a source that holds a
third of all rows sends one sketch per task like any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillpoint.llm.common import read_table, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

RATES = {"symbol_rate": 0.05, "dup_line_rate": 0.35, "repeat_rate": 0.35, "word_length": 2.0}
"""Measures with adaptive limits, and the least distance between a group's upper quartile and its limit."""

SPREAD = 6.0
"""A limit lies this many times the distance from median to upper quartile above that quartile, or further."""

MIN_GROUP = 100
"""Groups of fewer documents are judged by the merged sketch of their language, or of all documents."""

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure_text(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The measures of one whole UTF-8 text; words are runs of anything but ASCII white space."""
    words = text.split()
    chars = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        end = 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (
        len(words), len(chars.decode("utf-8", "replace")), len(chars) - len(chars.translate(None, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated,
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure_text(text.as_py() or b"") for text in batch.column(batch.num_columns - 1)]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], *(pa.array(c, pa.int64()) for c in columns)], [*batch.schema.names[:-1], *MEASURES]
        )


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the measures of ``text``; a NULL text measures 0 throughout."""
    rows = docs.select(*keep, F.col("text").cast("binary").alias("__text"))
    schema = StructType([*rows.schema.fields[:-1], *(StructField(name, LongType()) for name in MEASURES)])
    return rows.mapInArrow(_measure_batches, schema)


def _with_rates(measured: DataFrame) -> DataFrame:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return measured.withColumns({
        "symbol_rate": share("n_symbols", "word_chars"), "dup_line_rate": share("n_dup_lines", "n_lines"),
        "repeat_rate": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    })


def thresholds(rated: DataFrame) -> DataFrame:
    """Upper limits per ``lang`` and ``source``, from the documents that pass the base rules."""
    sketches = stored(
        rated.where(~F.col("base_failed")).groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in RATES]),
        "quantile-sketches",
    )
    by_lang = sketches.groupBy(F.col("lang").alias("__lang")).agg(
        F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in RATES]
    )
    overall = sketches.agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in RATES])
    groups = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("__lang"))).join(F.broadcast(overall))
    limits = []
    for m, least in RATES.items():
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(m)).when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        limits.append((upper + F.greatest(F.lit(least), SPREAD * (upper - middle))).alias(f"max_{m}"))
    return groups.select("lang", "source", *limits)


def judge(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, every measure, ``base_failed`` and ``kept`` for each document.

    NULL languages and sources form groups like any other.  A NULL or empty
    text has no words and so fails the base rules; an empty table gives no rows.
    """
    columns = list(dict.fromkeys([*keep, "lang", "source"]))
    rated = _with_rates(stored(measure(docs, columns), "text-measures"))
    limits = thresholds(rated).withColumnsRenamed({"lang": "__lang", "source": "__source"})
    same = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    usual = F.lit(True)
    for m in RATES:
        usual = usual & F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True))
    return rated.join(limits, same, "left").withColumn("kept", ~F.col("base_failed") & usual).drop("__lang", "__source")


def filter_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns and nothing else."""
    rows = docs.select(F.struct("*").alias("__row"), "lang", "source", "text")
    return judge(rows, ["__row"]).where("kept").select("__row.*")


def run_judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, folder, "documents"), ["doc_id"])
