"""Loading CSV files as other programs write them."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructType, TimestampNTZType

from tillpoint.operators import profile_columns
from tillpoint.plans.csv_loading import load_csv_tables
from tillpoint.sources.csv import read_csv
from tillpoint.sources.tables import conform

SCHEMA = (
    StructType().add("id", LongType()).add("name", StringType()).add("day", DateType()).add("at", TimestampNTZType()).add("price", DecimalType(18, 2))
)


def save(folder, name, text):
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    with open(f"{folder}/{name}/part.csv", "wb") as file:
        file.write(text.encode())
    return f"{folder}/{name}"


@pytest.mark.parametrize("mark", ["", "\ufeff"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_and_timestamps_load_unchanged(spark, scratch, mark, end):
    lines = [
        "id,name,day,at,price", '1,"a\r\nb",2024-02-29,2024-02-29T10:00:00,1.5', '2,"c\nd, ""e""",,2024-02-29 10:00:00.25,-3',
        '3, é ,,2024-02-29T10:00:00.123456,""', '4,"",,,', '5,"\r",,,',
    ]
    rows = read_csv(spark, save(scratch, "t", mark + end.join([*lines, ""])), SCHEMA).orderBy("id").collect()
    at = datetime(2024, 2, 29, 10)
    assert [tuple(row) for row in rows] == [
        (1, "a\r\nb", date(2024, 2, 29), at, Decimal("1.50")), (2, 'c\nd, "e"', None, at.replace(microsecond=250_000), Decimal("-3.00")),
        (3, " é ", None, at.replace(microsecond=123_456), None), (4, None, None, None, None), (5, "\r", None, None, None),
    ]


def test_values_of_another_type_fail(spark, scratch):
    with pytest.raises(Exception, match="id is no bigint: x1"):
        read_csv(spark, save(scratch, "t", "id,name,day,at,price\nx1,,,,\n"), SCHEMA).collect()


def test_conform_gives_declared_columns(spark):
    rows = conform(spark.createDataFrame([("7", 1.5, "2024-01-02")], "id string, other double, day string"), SCHEMA)
    assert rows.schema.simpleString() == SCHEMA.simpleString()
    assert tuple(rows.first()) == (7, None, date(2024, 1, 2), None, None)


def test_profile_equals_plain_counts(spark):
    rows = [(1, "a", 2.5), (1, "A", None), (None, "a ", 2.5), (2, None, 1.0), (2, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, name string, x double")
    got = {tuple(row)[:2]: tuple(row)[2:] for row in profile_columns({"some": df, "none": df.limit(0)}).collect()}
    want = {("some", name): (len(rows), column.count(None), len(set(column) - {None})) for name, column in zip(df.columns, zip(*rows))}
    assert got == want | {("none", name): (0, 0, 0) for name in df.columns}


def test_tables_and_previews_are_written(spark, scratch):
    files = {
        "toy_products": save(scratch, "products", '\ufeffa,b,c,d,e\r\n1,"Bear, brown",Toys,"$1,299.99 ",N/A\r\n1,"Bear, brown",Toys,2,3\r\n'),
        "toy_stores": save(scratch, "stores", "a,b,c,d,e\r\n"),
    }
    profile = {(row.table_name, row.column_name): (row.rows, row.null_values, row.distinct_values) for row in load_csv_tables(spark, files, f"{scratch}/out").collect()}
    assert profile["toy_products", "product_name"] == (2, 0, 1) and profile["toy_products", "product_price"] == (2, 1, 1)
    assert profile["toy_stores", "store_id"] == (0, 0, 0) and len(profile) == 10
    assert {row.product_cost for row in spark.read.parquet(f"{scratch}/out/toy_products.parquet").collect()} == {Decimal("1299.99"), Decimal("2.00")}
    assert spark.read.csv(f"{scratch}/out/previews/toy_products", header=True).count() == 2


def test_profile_groups_values_by_column_number(spark, capsys):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    profile_columns({"some": df}).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line and "value" in line]
    assert shuffles and not any("column_name" in line for line in shuffles)
