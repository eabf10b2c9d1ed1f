"""Small document tables for the corpus tests; every text is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept string, size int"
"""The usual columns, and three whose names operators also give to columns of their own."""


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ordinary texts among NULL, empty, blank, very long, repeated and non-ASCII ones."""
    long = prose(1, 30_000)
    return [
        (1, prose(2, 120)), (2, None), (3, ""), (4, " \n\t "), (5, long), (6, prose(2, 120)), (7, "É ü 漢字   x" * 40),
        (8, "one"), (None, prose(3, 80)), (10, "a" * 1500), (1, prose(2, 120)), (12, prose(4, 60) + "\n" + prose(5, 60)),
        (13, prose(6, 60) + "\n" + prose(5, 60)), (14, "<|endoftext|> it's\r\n  1,234 <|startoftext|>"),
    ]


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with these ids and texts; every third has no source, every fourth no language."""
    rows = [
        (i, text, None if n % 4 == 3 else "en", None if n % 3 == 2 else f"s{n % 2}", None, "x", "y", 7)
        for n, (i, text) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)
