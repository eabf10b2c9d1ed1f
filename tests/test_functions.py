"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillpoint.functions import (
    canonicalize,
    fill_missing,
    format_count,
    format_money,
    null_sentinels,
    parse_date_by_shape,
    parse_money,
    rounded_mean,
    trim_lower,
)


def test_money_parsing_and_display(spark):
    rows = [("$1,299.99 ",), (" $245.50 ",), ("12.99",), ("N/A",), ("",), ("12..5",), ("$-",), ("1e5",),
            (None,), ("-12.00",), ("2.345",), ("nAn",), ("\t5",), ("$3,579",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(parse_money("s"), format_money(parse_money("s"))).collect()]
    assert got == [
        (Decimal("1299.99"), "$1,299.99"), (Decimal("245.50"), "$245.50"), (Decimal("12.99"), "$12.99"),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
        (Decimal("-12.00"), "-$12.00"), (Decimal("2.35"), "$2.35"), (None, None), (None, None),
        (Decimal("3579.00"), "$3,579.00"),
    ]


def test_money_display_negative_and_null(spark):
    df = spark.createDataFrame([(Decimal("-1234.5"),), (None,), (Decimal("542554.91"),)], "m decimal(19,2)")
    assert [r[0] for r in df.select(format_money("m")).collect()] == ["-$1,234.50", None, "$542,554.91"]


def test_count_display(spark):
    df = spark.createDataFrame([(0,), (12345678,), (7,), (38009,), (None,), (-1234,)], "n bigint")
    assert [r[0] for r in df.select(format_count("n")).collect()] == ["0", "12,345,678", "7", "38,009", None, "-1,234"]


def test_rounded_mean_is_exact(spark):
    # one value of 100.00 and 20,000 zeros: the exact mean 0.0049995 rounds to 0.00
    rows = [(Decimal("100.00"),)] + [(Decimal("0.00"),)] * 20000
    df = spark.createDataFrame(rows, "v decimal(18,2)")
    assert df.agg(rounded_mean("v", 2)).first()[0] == Decimal("0.00")


def test_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, Decimal("0.01")), (1, Decimal("0.00")), (2, Decimal("-0.01")), (2, Decimal("0.00")),
                                (3, None)], "g int, v decimal(18,2)")
    got = dict(df.groupBy("g").agg(rounded_mean("v", 2).alias("m")).collect())
    # 0.005 -> 0.01 and -0.005 -> -0.01; no values -> NULL
    assert got == {1: Decimal("0.01"), 2: Decimal("-0.01"), 3: None}


def test_rounded_mean_matches_fractions(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 30), rnd.randint(-10**7, 10**7)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = dict(df.groupBy("g").agg(rounded_mean("v", 0).alias("m")).collect())
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        exact = Fraction(sum(vals), len(vals)) * 100
        q = (2 * abs(exact) + 1) // 2
        expected = Decimal(int(q if exact >= 0 else -q)) / 100
        assert got[g] == expected


def test_dates_by_shape(spark):
    texts = ["2021-03-04", "03/04/2021", "04-03-2021", "3/4/2021", "02/30/2021", " 2021-03-04", "2021-03-04\n",
             "2023-13-01", "2024-02-30", "", None, "2021-3-04", "٢٠٢١-٠٣-٠٤"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_date_by_shape("s")).collect()]
    march4 = dt.date(2021, 3, 4)
    assert got == [march4, march4, march4] + [None] * 10


def test_dates_strict_raises(spark):
    df = spark.createDataFrame([("02/30/2021",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_date_by_shape("s", strict=True)).collect()


def test_text_helpers(spark):
    df = spark.createDataFrame([(" NY ",), ("\tny",), ("Ohio",), (None,), ("   ",), ("",)], "s string")
    out = df.select(
        canonicalize(trim_lower("s"), {"ny": "new york"}).alias("c"),
        fill_missing(trim_lower("s")).alias("f"),
        null_sentinels("s", ["ohio"], ignore_case=True).alias("n"),
    ).collect()
    assert [r.c for r in out] == ["new york", "\tny", "ohio", None, "", ""]
    assert [r.f for r in out] == ["ny", "\tny", "ohio", "unknown", "unknown", "unknown"]
    assert [r.n for r in out] == [" NY ", "\tny", None, None, "   ", ""]


def test_trim_keeps_tabs_and_lower_is_unicode(spark):
    df = spark.createDataFrame([("  ÉLAN\t ",)], "s string")
    assert df.select(trim_lower("s")).first()[0] == "élan\t"


def test_literal_lookup_needs_no_shuffle(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("s"))
    plan = df.select(canonicalize("s", {"1": "one"}))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
