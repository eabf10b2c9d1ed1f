"""Headed CSV export and declared-schema CSV import.

Options are chosen so a write followed by a read returns the same values:
padding is kept, quotes are doubled (RFC 4180), values may span lines, and
timestamps keep their microseconds.  An empty string reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillpoint.sources.tables import conform

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, quote_all: bool = False, single_file: bool = False) -> str:
    """Write ``df`` as headed CSV under ``path``, replacing what is there.

    Large tables are written one file per partition so the export and any
    later read stay parallel; ``single_file`` is for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "true" if quote_all else "false")
        .csv(path)
    )
    return path


def _line_end(spark: SparkSession, path: str) -> str:
    first = spark.read.option("lineSep", "\n").text(path).first()
    return "\r\n" if first and first.value.endswith("\r") else "\n"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema; columns are taken by position.

    Files may start with a byte-order mark and end their lines with CRLF or LF, all
    files of ``path`` alike.  Text is kept as it is, line breaks included; an empty
    field is NULL.  Timestamps are ISO, with 'T' or a space and any number of decimals.
    A value that doesn't fit its column's type fails the read.  Quoted line breaks keep
    a file from being split, so a large table should come as many files.
    """
    texts = StructType([StructField(name, StringType()) for name in schema.fieldNames()])
    options = CSV_OPTIONS | {"mode": "FAILFAST", "lineSep": _line_end(spark, path)}
    rows = spark.read.schema(texts).options(**options).csv(path)
    return conform(rows.select(*[F.nullif(F.col(name), F.lit("")).alias(name) for name in texts.fieldNames()]), schema)
