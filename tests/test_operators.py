"""Relational operators against brute-force or built-in equivalents."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.operators import add_column, check_length, global_ntile, global_ntiles, retype, tiles, top_per_group, update, with_total
from tillpoint.operators.relational import lookup_join


def _builtin_ntile(df, order, k):
    return df.withColumn("t", F.ntile(k).over(Window.orderBy(*order)))


@pytest.mark.parametrize("n", [0, 1, 2, 8, 14998, 14999, 15000])
@pytest.mark.parametrize("parts", [1, 3, 16])
def test_global_ntile_equals_builtin(spark, n, parts):
    rnd = random.Random(n)
    rows = [(i, None if rnd.random() < 0.1 else rnd.randint(0, 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = dict(global_ntile(df, order, 3, "t", partitions=parts).select("id", "t").collect())
    exp = dict(_builtin_ntile(df, order, 3).select("id", "t").collect())
    assert got == exp


@pytest.mark.parametrize("n", [0, 1, 2, 8, 2999, 3000, 3001])
@pytest.mark.parametrize("k", [3, 7])
def test_several_ntiles_equal_builtin(spark, monkeypatch, n, k):
    monkeypatch.setattr(tiles, "FEW", 40)
    monkeypatch.setattr(tiles, "SAMPLE", 60)
    rnd = random.Random(n)
    odd = lambda value: None if rnd.random() < 0.1 else value
    rows = [(f"é{i}" if i else None, odd(rnd.randint(0, 4)), odd(Decimal(rnd.randint(-900, 900)) / 100), odd(date(2024, 1, rnd.randint(1, 28)))) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v int, price decimal(18,2), day date").repartition(5)
    measures = {"a": [F.col("v"), F.col("id")], "b": [-F.col("price"), F.col("day"), F.col("id")], "c": [F.col("id")]}
    got = global_ntiles(df, measures, k)
    want = df.withColumns({name: F.ntile(k).over(Window.orderBy(*[c.asc_nulls_last() for c in order])) for name, order in measures.items()})
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_several_ntiles_need_an_order_without_ties(spark, monkeypatch):
    monkeypatch.setattr(tiles, "FEW", 40)
    with pytest.raises(ValueError, match="tied"):
        global_ntiles(spark.range(500).selectExpr("id", "1 AS v"), {"t": [F.col("v")]}, 3)


def test_global_ntile_equal_values_sizes(spark):
    df = spark.createDataFrame([(i, 5) for i in range(8)], "id int, v int")
    got = global_ntile(df, [F.col("v").asc(), F.col("id").asc()], 3, "t").groupBy("t").count().orderBy("t").collect()
    assert [(r.t, r["count"]) for r in got] == [(1, 3), (2, 3), (3, 2)]


def test_global_ntile_has_no_single_partition_exchange(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("v"))
    out = global_ntile(df, [F.col("v").asc(), F.col("id").asc()], 3, "t")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_top_per_group_keeps_ties_and_null_group(spark):
    rows = [("g", "a", 5.0), ("g", "b", 5.0), ("g", "c", 4.0), ("g", "d", None), (None, "e", 3.0), (None, "f", 2.0),
            ("h", "i", None)]
    df = spark.createDataFrame(rows, "genres string, app string, rating double")
    got = sorted((tuple(r) for r in top_per_group(df, ["genres"], "rating").collect()), key=repr)
    assert got == sorted([("g", "a", 5.0), ("g", "b", 5.0), (None, "e", 3.0)], key=repr)


def test_with_total_labels_total_not_null_key(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "name string, stock int")
    out = with_total(df, "name", [F.sum("stock").alias("stock")], "All_products")
    got = sorted((r.name, r.stock) for r in out.collect() if r.name is not None)
    assert got == [("All_products", 3), ("a", 1)]
    assert [r.stock for r in out.collect() if r.name is None] == [2]
    assert with_total(df.filter("false"), "name", [F.sum("stock").alias("stock")], "All_products").count() == 0


def test_lookup_join_broadcasts_small_dimension(spark):
    fact = spark.range(100).select((F.col("id") % 5).alias("k"))
    dim = spark.createDataFrame([(i, f"n{i}") for i in range(5)], "k long, name string")
    plan = lookup_join(fact, dim, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    big = lookup_join(fact, dim, "k", max_rows=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in big.lower()


def test_update_is_simultaneous_and_conditional(spark):
    df = spark.createDataFrame([(1, 2), (3, None)], "a int, b int")
    out = update(df, {"a": F.col("b"), "b": F.col("a")})
    assert [tuple(r) for r in out.collect()] == [(2, 1), (None, 3)]
    out = update(df, {"a": F.lit(0)}, where=F.col("b") > 1)
    assert [r.a for r in out.collect()] == [0, 3]


def test_add_retype_and_length_check(spark):
    df = spark.createDataFrame([("1.50", "ab"), ("x", None)], "s string, name string")
    out = retype(add_column(df, "n", "int"), "s", "decimal(18,2)", F.col("s").try_cast("decimal(18,2)"))
    assert [tuple(r) for r in out.select("s", "n").collect()][0][1] is None
    assert check_length(df, "name", 2).count() == 2
    with pytest.raises(Exception):
        check_length(df, "name", 1).collect()


@pytest.mark.parametrize("parts", [1, 5])
def test_grouped_ntile_equals_builtin(spark, parts):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 3)) for i in range(500)]
    rows += [(1000 + i, "solo", 1) for i in range(2)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    order = [F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = dict(global_ntile(df, order, 3, "t", partitions=parts, partition_by=["g"]).select("id", "t").collect())
    exp = dict(df.withColumn("t", F.ntile(3).over(Window.partitionBy("g").orderBy(*order))).select("id", "t").collect())
    assert got == exp
