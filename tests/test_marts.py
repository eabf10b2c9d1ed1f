"""The wide sales table and the order value report on rows counted by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrameWriter

from tests.conftest import data_dir
from tillpoint.plans.orders_table import current_orders, latest_orders, merge_order_batch, order_value_report
from tillpoint.plans.retail import run_total_revenue
from tillpoint.plans.sales_mart import read_sales_mart, read_unknown_sales, write_sales_mart
from tillpoint.schemas import RAW_ORDERS, TOY_PRODUCTS, TOY_SALES, TOY_STORES
from tillpoint.sources import read_raw

DAY, TIME = date(2024, 1, 5), datetime(2024, 1, 6, 9, 30, 0, 5)


def test_every_sale_is_in_one_of_two_tables(spark, scratch):
    # Made-up rows: product 1 is listed twice, product 3 has no readable price, store 9 and product 8 are unknown.
    products = [(1, "bear", "Toys", "$1.00", "$2.50 "), (1, "bear", "Toys", "$1.00", "$3.00"), (3, " top", None, "N/A", "4"), (None, "x", "x", "1", "1")]
    stores = [(7, "Kiddo 7", "Peñasco Azul", "Mall", None), (None, "x", "x", "x", None)]
    sales = [(1, 7, 1, 2), (1, 7, 1, 2), (2, 7, 3, 1), (3, 7, 1, None), (4, 9, 1, 1), (5, 7, 8, 1), (6, None, 1, 1), (7, 7, None, 1), (None, 9, 8, 1)]
    sales = [(sale, DAY, store, product, units, TIME) for sale, store, product, units in sales]
    write_sales_mart(*(spark.createDataFrame(*table) for table in ((sales, TOY_SALES), (products, TOY_PRODUCTS), (stores, TOY_STORES))), f"{scratch}/mart")
    wide = sorted((row.sale_id, row.product_name, row.store_city, row.revenue, row.profit) for row in read_sales_mart(spark, f"{scratch}/mart").where("units_sold > 0").collect())
    city = "Peñasco Azul"
    assert wide[:4] == [(1, "bear", city, Decimal("5.00"), Decimal("3.00"))] * 2 + [(1, "bear", city, Decimal("6.00"), Decimal("4.00"))] * 2
    assert wide[4:] == [(2, " top", city, Decimal("4.00"), None)]
    assert read_sales_mart(spark, f"{scratch}/mart").where("sale_id = 3 AND revenue IS NULL").count() == 2
    assert sorted(map(tuple, read_unknown_sales(spark, f"{scratch}/mart").collect()), key=str) == sorted(sales[4:], key=str)


def test_mart_accounts_for_all_sales_and_revenue(spark, scratch):
    for folder in ("sf0.001", "odd"):
        root, table = data_dir(folder), f"{scratch}/{folder}"
        sales = read_raw(spark, root, "toy_sales")
        write_sales_mart(sales, read_raw(spark, root, "toy_products"), read_raw(spark, root, "toy_stores"), table)
        kept, aside = read_sales_mart(spark, table), read_unknown_sales(spark, table)
        assert kept.agg({"revenue": "sum"}).first()[0] == run_total_revenue(spark, root).first().revenue
        assert kept.select("sale_id", "store_id", "product_id").intersect(aside.select("sale_id", "store_id", "product_id")).count() == 0
        known = sales.join(kept.select("product_id").distinct(), "product_id", "left_semi").join(kept.select("store_id").distinct(), "store_id", "left_semi")
        assert known.count() + aside.count() == sales.count()


def test_both_kinds_of_sales_are_written_without_a_sort(spark, scratch, monkeypatch):
    writers, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        writers.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_sales_mart(*(spark.createDataFrame([], schema) for schema in (TOY_SALES, TOY_PRODUCTS, TOY_STORES)), f"{scratch}/mart")
    assert writers == ["2"] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_no_sales_make_empty_tables(spark, scratch):
    write_sales_mart(*(spark.createDataFrame([], schema) for schema in (TOY_SALES, TOY_PRODUCTS, TOY_STORES)), f"{scratch}/mart")
    assert read_sales_mart(spark, f"{scratch}/mart").count() == read_unknown_sales(spark, f"{scratch}/mart").count() == 0


def order(order_id, day, category, amount, hour, name="n"):
    return (order_id, "c", name, "e@x", day, category, amount, None, None, None, None, datetime(2024, 5, 1, hour))


def test_order_values_of_ties_and_corrections(spark, scratch):
    # Made-up orders: 1 is corrected, 2 arrives twice at once and its later name counts, 5 has no amount, 6 no date.
    first = [order(1, "2024-03-04", " Electrnics", "$10", 1), order(2, "03/05/2024", "electronics", "1.01", 1, "a"), order(2, "03/05/2024", "electronics", "2.00", 1, "b")]
    later = [
        order(1, "2024-03-04", " Electrnics", "$10.01", 2), order(4, "2024-03-09", "ELECTRONICS ", "-5", 1), order(5, "2024-03-09", "books", "NaN", 1),
        order(6, "3/4/2024", None, "7", 1), order(None, "2024-03-09", "books", "7", 1), order(6, "3/4/2024", None, "7", 1),
    ]
    want = {
        (2024, 3, "electronics", 3, 3, Decimal("7.01"), Decimal("2.34")), (2024, 3, "books", 1, 0, None, None), (None, None, None, 1, 1, Decimal("7.00"), Decimal("7.00")),
    }
    assert set(map(tuple, order_value_report(latest_orders(spark.createDataFrame(first + later, RAW_ORDERS))).collect())) == want
    for name, batch in (("later", later), ("first", first)):
        merge_order_batch(spark.createDataFrame(batch, RAW_ORDERS), f"{scratch}/orders", name)
    assert set(map(tuple, order_value_report(current_orders(spark, f"{scratch}/orders")).collect())) == want
