"""Sales, profit and inventory reports for a toy-store chain.

Inputs are the raw tables ``toy_sales`` (fact), ``toy_inventory`` (stock
snapshot), ``toy_products`` and ``toy_stores`` (dimensions).  Three measures
recur, each summed exactly and returned as ``decimal(19,2)``:

* revenue    = product_price * units_sold
* profit     = (product_price - product_cost) * units_sold
* stock cost = product_cost * stock_on_hand

Prices arrive as spreadsheet text and are parsed with ``parse_money``.  Joins
are inner on the id and keep every matching row, so a product id listed twice
counts twice; reports that group by name merge ids sharing a name.  The
dimensions are broadcast after a row-count check (``lookup_join``), so the
fact table is scanned once and never shuffled for a join; the only shuffle in
most reports is the small one of the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.functions import format_count, format_money, format_percent, parse_money, round_half_away, rounded_mean, to_money
from tillpoint.functions.dates import micros_between
from tillpoint.operators import lookup_join, share_of_total, top_k, with_total
from tillpoint.session import run_dir
from tillpoint.sources import read_raw
from tillpoint.sources.csv import write_csv

CHAIN_NAME = "Kiddo Kingdom"
"""The chain's name, removed from store names in store-level rankings."""

TOTAL_LABEL = "All_products"
"""Label of the grand-total row of the stock report."""


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def typed_products(products: DataFrame) -> DataFrame:
    """Products with cost and price parsed from text into ``decimal(18,2)``."""
    return products.select(
        "product_id",
        "product_name",
        "product_category",
        parse_money("product_cost").alias("product_cost"),
        parse_money("product_price").alias("product_price"),
    )


def _revenue() -> Column:
    return F.col("product_price") * F.col("units_sold")


def _profit() -> Column:
    return (F.col("product_price") - F.col("product_cost")) * F.col("units_sold")


def _stock_cost() -> Column:
    return F.col("product_cost") * F.col("stock_on_hand")


def _with_products(facts: DataFrame, products: DataFrame, *cols: str) -> DataFrame:
    dim = typed_products(products).select("product_id", *cols)
    return lookup_join(facts, dim, "product_id")


def _with_stores(facts: DataFrame, stores: DataFrame, *cols: str) -> DataFrame:
    return lookup_join(facts, stores.select("store_id", *cols), "store_id")


def _sales_in_known_stores(sales: DataFrame, products: DataFrame, stores: DataFrame, product_cols, store_cols) -> DataFrame:
    priced = _with_products(sales, products, *product_cols)
    return _with_stores(priced, stores, *store_cols)


# ---------------------------------------------------------------- previews


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending, NULLs last)."""
    cols = order_by or df.columns
    return top_k(df, [_asc(c) for c in cols], n)


# ---------------------------------------------------------------- headline totals


def total_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue of sales whose product and store are both known."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_price"], [])
    return pairs.agg(to_money(F.sum(_revenue())).alias("revenue"))


def total_profit(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Profit of sales with a known product; stores are not consulted."""
    pairs = _with_products(sales, products, "product_price", "product_cost")
    return pairs.agg(to_money(F.sum(_profit())).alias("total_profit"))


def total_units_sold(sales: DataFrame) -> DataFrame:
    """Units over every sale row."""
    return sales.agg(F.sum("units_sold").cast("bigint").alias("total_units_sold"))


def total_stock(inventory: DataFrame) -> DataFrame:
    """Units in stock over the whole snapshot."""
    return inventory.agg(F.sum("stock_on_hand").cast("bigint").alias("stock"))


def total_inventory_cost(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """All stock valued at product cost; stores are not consulted."""
    pairs = _with_products(inventory, products, "product_cost")
    return pairs.agg(to_money(F.sum(_stock_cost())).alias("inventory_cost"))


def _product_totals(products: DataFrame) -> DataFrame:
    """Per product id: summed price, margin and cost over its rows (repeats count)."""
    typed = typed_products(products)
    return typed.groupBy("product_id").agg(
        F.sum("product_price").alias("__price"),
        F.sum(F.col("product_price") - F.col("product_cost")).alias("__margin"),
        F.sum("product_cost").alias("__cost"),
    )


def _store_rows(stores: DataFrame) -> DataFrame:
    return stores.groupBy("store_id").agg(F.count(F.lit(1)).alias("__stores"))


def retail_kpi_summary(sales: DataFrame, products: DataFrame, stores: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row: total revenue, profit, units sold, stock and stock value.

    Each product id is first reduced to the sums of its rows' price, margin
    and cost, and each store id to its row count.  Because every measure is a
    product of a fact column and a dimension value, the sum over all matching
    pairs equals the fact value times these per-id sums; so sales and stock are
    each scanned once with two small broadcast lookups, and both feed a single
    aggregate through one union instead of five separate jobs.
    """
    ptot = _product_totals(products)
    sales_side = lookup_join(sales.select("store_id", "product_id", "units_sold"), ptot, "product_id", "left")
    sales_side = lookup_join(sales_side, _store_rows(stores), "store_id", "left")
    sales_terms = sales_side.select(
        (F.col("units_sold") * F.col("__price") * F.col("__stores")).alias("rev"),
        (F.col("units_sold") * F.col("__margin")).alias("profit"),
        F.col("units_sold").cast("bigint").alias("units"),
        F.lit(None).cast("bigint").alias("stock"),
        F.lit(None).cast("decimal(38,2)").alias("stock_cost"),
    )
    inv_side = lookup_join(inventory.select("product_id", "stock_on_hand"), ptot, "product_id", "left")
    inv_terms = inv_side.select(
        F.lit(None).cast("decimal(38,2)").alias("rev"),
        F.lit(None).cast("decimal(38,2)").alias("profit"),
        F.lit(None).cast("bigint").alias("units"),
        F.col("stock_on_hand").cast("bigint").alias("stock"),
        (F.col("stock_on_hand") * F.col("__cost")).alias("stock_cost"),
    )
    both = sales_terms.unionByName(inv_terms)
    return both.agg(
        to_money(F.sum("rev")).alias("total_revenue"),
        to_money(F.sum("profit")).alias("total_profit"),
        F.sum("units").alias("total_units_sold"),
        F.sum("stock").alias("total_stock"),
        to_money(F.sum("stock_cost")).alias("inventory_cost"),
    )


# ---------------------------------------------------------------- grouped reports


def profit_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean profit per sale line (two places) and total profit per category."""
    pairs = _with_products(sales, products, "product_category", "product_price", "product_cost")
    out = pairs.withColumn("__profit", _profit()).groupBy("product_category").agg(
        rounded_mean("__profit", 2, dtype="decimal(19,2)").alias("avg_profit"),
        to_money(F.sum("__profit")).alias("store_profit"),
    )
    return out.orderBy(_desc("store_profit"), _asc("product_category"))


def stock_by_product(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock per product name plus a grand-total row labelled ``All_products``."""
    pairs = _with_products(inventory, products, "product_name")
    out = with_total(pairs, "product_name", [F.sum("stock_on_hand").cast("bigint").alias("stock")], TOTAL_LABEL)
    return out.orderBy(_asc("product_name"))


def top_store_category_profit(
    sales: DataFrame, products: DataFrame, stores: DataFrame, strip: str = CHAIN_NAME, n: int = 10
) -> DataFrame:
    """Most profitable store and category pairs; the chain name is removed after grouping."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_category", "product_price", "product_cost"], ["store_name"])
    grouped = pairs.groupBy("store_name", "product_category").agg(to_money(F.sum(_profit())).alias("profit"))
    stripped = grouped.withColumn("store_name", F.ltrim(F.replace(F.col("store_name"), F.lit(strip), F.lit(""))))
    return top_k(stripped.select("store_name", "product_category", "profit"), [_desc("profit"), _asc("store_name"), _asc("product_category")], n)


def monthly_units(sales: DataFrame) -> DataFrame:
    """Units per calendar month over all sales, as a number and as display text."""
    out = sales.groupBy(
        F.year("date_of_transaction").alias("year"), F.month("date_of_transaction").alias("month")
    ).agg(F.sum("units_sold").cast("bigint").alias("units"))
    return out.withColumn("units_text", format_count("units")).orderBy(_asc("year"), _asc("month"))


def units_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units per store id, named, busiest first; totals are taken before the store lookup."""
    totals = sales.groupBy("store_id").agg(F.sum("units_sold").cast("bigint").alias("total_units"))
    named = _with_stores(totals, stores, "store_name")
    return named.select("store_name", "total_units").orderBy(_desc("total_units"), _asc("store_name"))


def store_unit_share(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units per store with each store's share of all units sold in known stores."""
    rows = units_by_store(sales, stores)
    with_grand = rows.withColumn("__grand", rows.agg(F.sum("total_units")).scalar())
    pct = round_half_away(F.col("total_units") * F.lit(100), F.col("__grand"), 2)
    out = with_grand.select("store_name", "total_units", format_percent(pct).alias("pct_of_total"))
    return out.orderBy(_desc("total_units"), _asc("store_name"))


def revenue_by_location(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store location type, largest first."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_price"], ["store_location"])
    out = pairs.groupBy("store_location").agg(to_money(F.sum(_revenue())).alias("revenue"))
    return out.orderBy(_desc("revenue"), _asc("store_location"))


def monthly_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per calendar month of sales with a known product and store, with display text."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_price"], [])
    out = pairs.groupBy(
        F.year("date_of_transaction").alias("year"), F.month("date_of_transaction").alias("month")
    ).agg(to_money(F.sum(_revenue())).alias("revenue"))
    return out.withColumn("revenue_text", format_money("revenue")).orderBy(_asc("year"), _asc("month"))


def category_monthly_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and units per product category and calendar month."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_category", "product_price"], [])
    return pairs.groupBy(
        "product_category",
        F.year("date_of_transaction").alias("year"),
        F.month("date_of_transaction").alias("month"),
    ).agg(
        to_money(F.sum(_revenue())).alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units"),
    )


def top_store_product_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """Store and product-name pairs with the highest revenue."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_name", "product_price"], ["store_name"])
    out = pairs.groupBy("store_name", "product_name").agg(to_money(F.sum(_revenue())).alias("revenue"))
    return top_k(out, [_desc("revenue"), _asc("product_name"), _asc("store_name")], n)


def top_store_category_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """Store and product-category pairs with the highest revenue."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_category", "product_price"], ["store_name"])
    out = pairs.groupBy("store_name", "product_category").agg(to_money(F.sum(_revenue())).alias("revenue"))
    return top_k(out, [_desc("revenue"), _asc("product_category"), _asc("store_name")], n)


def top_inventory_cost(inventory: DataFrame, products: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """Product names with the most money tied up in stock at known stores."""
    pairs = _with_stores(_with_products(inventory, products, "product_name", "product_cost"), stores)
    out = pairs.groupBy("product_name").agg(to_money(F.sum(_stock_cost())).alias("inventory_cost"))
    return top_k(out, [_desc("inventory_cost"), _asc("product_name")], n)


def store_inventory_share(
    inventory: DataFrame, products: DataFrame, stores: DataFrame, store_name: Column | str, n: int = 5
) -> DataFrame:
    """For one named store: its costliest product names in stock and their share of its stock value.

    A detail's share is its stock cost over the total stock cost of its store
    id; shares are summed per product name.  ``store_name`` may be a literal or
    a column (for example a scalar subquery that looks the name up).
    """
    target = F.lit(store_name) if isinstance(store_name, str) else store_name
    detail = _with_products(inventory, products, "product_name", "product_cost").select(
        "store_id", "product_name", _stock_cost().alias("__cost")
    )
    store_totals = detail.groupBy("store_id").agg(F.sum("__cost").alias("__store_total"))
    targets = stores.filter(F.col("store_name") == target).select("store_id")
    kept = lookup_join(detail, targets, "store_id")
    per_store = kept.groupBy("product_name", "store_id").agg(F.sum("__cost").alias("__c"))
    per_store = per_store.join(store_totals, "store_id")
    # Each store's share is cut to 16 places.  The parts that are cut off add up to less than one
    # last place per store, which is added back before the sum is rounded once.
    cents = lambda name: (F.col(name) * F.lit(100)).cast("decimal(38,0)")
    place = F.lit(10**16).cast("decimal(17,0)")
    total = F.when(cents("__store_total") != 0, cents("__store_total"))
    cost = (cents("__c") * place).cast("decimal(38,0)")
    share = F.call_function("div", cost, total).cast("decimal(38,0)")
    cut = (share * total).cast("decimal(38,0)") != cost
    rest = F.when(cut, F.signum("__c") * F.signum("__store_total")).otherwise(F.lit(0))
    out = per_store.groupBy("product_name").agg(
        to_money(F.sum("__c")).alias("inventory_cost"),
        round_half_away((F.sum(share) + F.sum(rest.cast("decimal(10,0)"))) * F.lit(100), place, 2).alias("__pct"),
    )
    out = out.select("product_name", "inventory_cost", format_percent("__pct").alias("pct_of_store_cost"))
    return top_k(out, [_desc("inventory_cost"), _asc("product_name")], n)


def top_products_by_profit(sales: DataFrame, products: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """Product names earning the most profit in known stores."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_name", "product_price", "product_cost"], [])
    out = pairs.groupBy("product_name").agg(to_money(F.sum(_profit())).alias("total_profit"))
    return top_k(out, [_desc("total_profit"), _asc("product_name")], n)


def top_products_by_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame, n: int = 5) -> DataFrame:
    """Product names with the most revenue in known stores."""
    pairs = _sales_in_known_stores(sales, products, stores, ["product_name", "product_price"], [])
    out = pairs.groupBy("product_name").agg(to_money(F.sum(_revenue())).alias("revenue"))
    return top_k(out, [_desc("revenue"), _asc("product_name")], n)


def store_scorecard(sales: DataFrame, products: DataFrame, stores: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per known store id: revenue, profit, units sold and stock value.

    Sales and stock are each aggregated to one row per store id before they
    meet the store list, so the joins run on store-sized inputs.
    """
    ptot = _product_totals(products)
    sales_side = lookup_join(sales.select("store_id", "product_id", "units_sold"), ptot, "product_id", "left")
    per_store_sales = sales_side.groupBy("store_id").agg(
        to_money(F.sum(F.col("units_sold") * F.col("__price"))).alias("revenue"),
        to_money(F.sum(F.col("units_sold") * F.col("__margin"))).alias("profit"),
        F.sum("units_sold").cast("bigint").alias("units"),
    )
    inv_side = lookup_join(inventory.select("store_id", "product_id", "stock_on_hand"), ptot, "product_id", "left")
    per_store_stock = inv_side.groupBy("store_id").agg(
        to_money(F.sum(F.col("stock_on_hand") * F.col("__cost"))).alias("stock_value")
    )
    known = (
        stores.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.min(
                F.struct(
                    F.col("store_name").isNull(), "store_name", F.col("store_location").isNull(), "store_location"
                )
            ).alias("__s")
        )
        .select("store_id", F.col("__s.store_name").alias("store_name"), F.col("__s.store_location").alias("store_location"))
    )
    out = known.join(per_store_sales, "store_id", "left").join(per_store_stock, "store_id", "left")
    return out.select("store_id", "store_name", "store_location", "revenue", "profit", "units", "stock_value")


def late_sales_report(sales: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """How late sale lines reach the warehouse, per transaction month.

    A line's delay is ``loaded_at`` minus midnight at the start of its
    transaction date, in whole hours rounded down; lines delayed more than
    ``late_after_hours`` are late.
    """
    start = F.col("date_of_transaction").cast("timestamp_ntz")
    micros = micros_between(start, F.col("loaded_at"))
    hour = 3_600_000_000
    delay = F.call_function("div", micros - F.pmod(micros, F.lit(hour)), F.lit(hour))
    late = delay > F.lit(late_after_hours)
    return (
        sales.withColumn("__delay", delay)
        .withColumn("__late", late)
        .groupBy(F.year("date_of_transaction").alias("year"), F.month("date_of_transaction").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            F.count(F.when(F.col("__late"), F.lit(1))).alias("late_rows"),
            F.max("__delay").cast("bigint").alias("max_delay_hours"),
            F.sum(F.when(F.col("__late"), F.col("units_sold"))).cast("bigint").alias("late_units"),
        )
    )


# ---------------------------------------------------------------- jobs over a table folder


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_raw(spark, root, n) for n in names]


def run_preview_products(spark: SparkSession, root: str) -> DataFrame:
    """First ten raw product rows in a fixed order."""
    return preview(read_raw(spark, root, "toy_products"), 10)


def run_preview_stores(spark: SparkSession, root: str) -> DataFrame:
    """First ten raw store rows in a fixed order."""
    return preview(read_raw(spark, root, "toy_stores"), 10)


def run_preview_sales(spark: SparkSession, root: str) -> DataFrame:
    """First ten raw sale rows in a fixed order."""
    return preview(read_raw(spark, root, "toy_sales"), 10)


def run_preview_inventory(spark: SparkSession, root: str) -> DataFrame:
    """First ten raw inventory rows in a fixed order."""
    return preview(read_raw(spark, root, "toy_inventory"), 10)


def run_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return total_revenue(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_total_profit(spark: SparkSession, root: str) -> DataFrame:
    return total_profit(*_tables(spark, root, "toy_sales", "toy_products"))


def run_total_units_sold(spark: SparkSession, root: str) -> DataFrame:
    return total_units_sold(read_raw(spark, root, "toy_sales"))


def run_total_stock(spark: SparkSession, root: str) -> DataFrame:
    return total_stock(read_raw(spark, root, "toy_inventory"))


def run_total_inventory_cost(spark: SparkSession, root: str) -> DataFrame:
    return total_inventory_cost(*_tables(spark, root, "toy_inventory", "toy_products"))


def run_retail_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return retail_kpi_summary(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores", "toy_inventory"))


def run_profit_by_category(spark: SparkSession, root: str) -> DataFrame:
    return profit_by_category(*_tables(spark, root, "toy_sales", "toy_products"))


def run_stock_by_product(spark: SparkSession, root: str) -> DataFrame:
    return stock_by_product(*_tables(spark, root, "toy_inventory", "toy_products"))


def run_top_store_category_profit(spark: SparkSession, root: str) -> DataFrame:
    return top_store_category_profit(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_units_by_store(spark: SparkSession, root: str) -> DataFrame:
    return units_by_store(*_tables(spark, root, "toy_sales", "toy_stores"))


def run_store_unit_share(spark: SparkSession, root: str) -> DataFrame:
    return store_unit_share(*_tables(spark, root, "toy_sales", "toy_stores"))


def run_revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_location(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return category_monthly_revenue(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_top_store_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_store_product_revenue(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_top_store_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_store_category_revenue(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_top_inventory_cost(spark: SparkSession, root: str) -> DataFrame:
    return top_inventory_cost(*_tables(spark, root, "toy_inventory", "toy_products", "toy_stores"))


def run_store_inventory_share(spark: SparkSession, root: str, store_id: int = 7) -> DataFrame:
    """Stock-value shares for the store named like ``store_id`` (the busiest store by default)."""
    inventory, products, stores = _tables(spark, root, "toy_inventory", "toy_products", "toy_stores")
    name = stores.filter(F.col("store_id") == store_id).agg(F.min("store_name")).scalar()
    return store_inventory_share(inventory, products, stores, name)


def run_top_products_by_profit(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_profit(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return top_products_by_revenue(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return store_scorecard(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores", "toy_inventory"))


def run_late_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return late_sales_report(read_raw(spark, root, "toy_sales"))


def _publish(report: DataFrame, name: str, text_cols: list[str], out_dir: str) -> DataFrame:
    """Write a report table and a headed CSV of its display columns; return the table."""
    spark = report.sparkSession
    table = f"{out_dir}/{name}"
    report.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table).orderBy(_asc("year"), _asc("month"))
    write_csv(written.select(*text_cols), f"{out_dir}/{name}_csv", quote_all=True, single_file=True)
    return written


def run_monthly_revenue_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue written as a report table and exported as CSV (the flagship report)."""
    out_dir = out_dir or run_dir(spark, "monthly_revenue_report")
    report = monthly_revenue(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))
    return _publish(report, "monthly_revenue", ["year", "month", "revenue_text"], out_dir)


def run_monthly_units_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly units written as a report table and exported as CSV."""
    out_dir = out_dir or run_dir(spark, "monthly_units_report")
    report = monthly_units(read_raw(spark, root, "toy_sales"))
    return _publish(report, "monthly_units", ["year", "month", "units_text"], out_dir)


def approx_top_selling_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling more than ``share`` of all units, with their unit counts.

    Unit sums per product are exact and the sales are read once: the scan
    aggregates partially per partition, so each task ships one row per product
    it saw, and a product holding a third of all rows costs no more than any
    other.  The grand total is a scalar subquery over that per-product
    result; Spark reuses the aggregate's shuffle for it, so the sales are
    still scanned once and only partial sums meet in one task.
    """
    per_product = sales.groupBy("product_id").agg(F.sum("units_sold").cast("bigint").alias("approx_units"))
    grand = share_of_total(per_product, "approx_units")
    return per_product.filter(F.col("approx_units") > grand * F.lit(share))


def run_approx_top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_selling_products(read_raw(spark, root, "toy_sales"))


def _known_store_names(stores: DataFrame) -> DataFrame:
    """One row per non-NULL store id with a name from one of its rows (named rows preferred)."""
    return (
        stores.filter(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.min(F.struct(F.col("store_name").isNull(), "store_name")).alias("__s"))
        .select("store_id", F.col("__s.store_name").alias("store_name"))
    )


def store_monthly_revenue_share(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each known store's revenue per month and its share of that month's revenue.

    Revenue is summed per store id and month first; the month totals are then
    a window over those rows partitioned by month, so each window holds one
    row per store, never the sales themselves.
    """
    pairs = _sales_in_known_stores(sales, products, stores, ["product_price"], [])
    per_store = pairs.groupBy(
        "store_id", F.year("date_of_transaction").alias("year"), F.month("date_of_transaction").alias("month")
    ).agg(F.sum(_revenue()).alias("__rev"))
    month_total = F.sum("__rev").over(Window.partitionBy("year", "month"))
    shares = per_store.withColumn("__total", month_total)
    cents = (F.col("__rev") * 100).cast("decimal(38,0)")
    total_cents = (F.col("__total") * 100).cast("decimal(38,0)")
    out = shares.select(
        "store_id", "year", "month",
        to_money("__rev").alias("revenue"),
        round_half_away(cents * F.lit(100), total_cents, 2).alias("pct_of_month"),
    )
    return lookup_join(out, _known_store_names(stores), "store_id").select(
        "store_id", "store_name", "year", "month", "revenue", "pct_of_month"
    )


def stock_cover_days(sales: DataFrame, inventory: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock left per store and product at the recent daily sales rate.

    The rate is the units sold in the last ``window_days`` days of sales data
    (ending at the latest transaction date) divided by ``window_days``; cover
    is stock over that rate, rounded half away from zero to one place, NULL
    when nothing sold.  Both sides are aggregated to one row per pair before
    they meet, so the join never sees a hot key's raw rows.
    """
    latest = sales.agg(F.max("date_of_transaction")).scalar()
    recent = sales.filter(F.col("date_of_transaction") > F.date_sub(latest, window_days))
    sold = recent.groupBy("store_id", "product_id").agg(F.sum("units_sold").cast("bigint").alias("units_recent"))
    stock = inventory.groupBy("store_id", "product_id").agg(F.sum("stock_on_hand").cast("bigint").alias("stock"))
    keys = F.col("s.store_id").eqNullSafe(F.col("u.store_id")) & F.col("s.product_id").eqNullSafe(F.col("u.product_id"))
    joined = stock.alias("s").join(sold.alias("u"), keys, "left")
    cover = F.when(
        F.col("units_recent") > 0,
        round_half_away(F.col("stock") * F.lit(window_days) * F.lit(10), F.col("units_recent") * F.lit(10), 1, "decimal(38,1)"),
    )
    return joined.select(
        F.col("s.store_id").alias("store_id"), F.col("s.product_id").alias("product_id"),
        "stock", F.coalesce("units_recent", F.lit(0)).alias("units_recent"), cover.alias("cover_days"),
    )


WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
"""English day names in ISO order, Monday being day 1."""


def weekday_revenue_by_location(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue and units per store location type and ISO weekday, with the day's share of the location.

    Sales with a known product and store are summed per location and weekday
    during the scan (partial aggregation), so a busy store or product adds no
    shuffle volume; the location totals are then a window over at most eight
    rows per location (seven days and unknown dates).
    """
    pairs = _sales_in_known_stores(sales, products, stores, ["product_price"], ["store_location"])
    per_day = pairs.groupBy(
        "store_location", (F.weekday("date_of_transaction") + 1).alias("weekday")
    ).agg(F.sum(_revenue()).alias("__rev"), F.sum("units_sold").cast("bigint").alias("units"))
    per_day = per_day.withColumn("__total", F.sum("__rev").over(Window.partitionBy("store_location")))
    cents = (F.col("__rev") * 100).cast("decimal(38,0)")
    total_cents = (F.col("__total") * 100).cast("decimal(38,0)")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    out = per_day.select(
        "store_location",
        "weekday",
        F.when(F.col("weekday").isNotNull(), F.element_at(names, F.col("weekday"))).alias("weekday_name"),
        "units",
        to_money("__rev").alias("revenue"),
        round_half_away(cents * F.lit(100), total_cents, 2).alias("pct_of_location"),
    )
    return out.orderBy(_asc("store_location"), _asc("weekday"))


def tidy_categories(products: DataFrame) -> DataFrame:
    """Product ids with one spelling per category: case and padding variants merge.

    Spellings that agree once trimmed and lower-cased are one category, shown
    as the smallest trimmed spelling (capitalised forms sort first).  The
    window runs over the product dimension only.
    """
    trimmed = F.trim(F.col("product_category"))
    label = F.min(trimmed).over(Window.partitionBy(F.lower(trimmed)))
    return products.select("product_id", label.alias("product_category"))


def sell_through_by_category(sales: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold against stock on hand per category: the percentage of goods that has sold.

    ``sell_through_pct`` is units sold / (units sold + stock on hand) x 100,
    rounded half away from zero to two places, NULL when both are zero; a
    category with neither sales nor stock rows is not listed.  All stores
    count, as inventory and sales both cover unknown stores.  Sales and
    stock are reduced to one row per product id before anything is joined,
    so the joins and the final grouping see catalogue-sized inputs only.
    """
    sold = sales.groupBy("product_id").agg(F.sum("units_sold").cast("bigint").alias("__units"))
    stock = inventory.groupBy("product_id").agg(F.sum("stock_on_hand").cast("bigint").alias("__stock"))
    per_product = sold.join(stock, "product_id", "full")
    labelled = lookup_join(per_product, tidy_categories(products), "product_id")
    out = labelled.groupBy("product_category").agg(
        F.coalesce(F.sum("__units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("__stock"), F.lit(0)).cast("bigint").alias("stock"),
    )
    pct = round_half_away(F.col("units_sold") * F.lit(100), F.col("units_sold") + F.col("stock"), 2)
    return out.withColumn("sell_through_pct", pct).orderBy(_desc("sell_through_pct"), _asc("product_category"))


def full_years_between(start: Column, end: Column) -> Column:
    """Whole years from ``start`` to ``end`` (dates), counted like ages; NULL if either is NULL."""
    before_anniversary = (F.month(end) * 100 + F.dayofmonth(end)) < (F.month(start) * 100 + F.dayofmonth(start))
    return (F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)).cast("int")


def revenue_by_store_age(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units and revenue per store by how many whole years a store had been open at the sale.

    Sales with a known product and store are grouped by the store's full
    years open on the transaction date (NULL when the opening date is
    unknown; negative for sales dated before it), aggregated partially in
    the scan.  ``stores`` counts distinct store ids selling at that age, and
    ``revenue_per_store`` is revenue over that count, rounded half away from
    zero to two places.
    """
    pairs = _sales_in_known_stores(sales, products, stores, ["product_price"], ["store_open_date"])
    age = full_years_between(F.col("store_open_date"), F.col("date_of_transaction"))
    out = pairs.groupBy(age.alias("years_open")).agg(
        F.count_distinct("store_id").alias("stores"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum(_revenue()).alias("__rev"),
    )
    cents = (F.col("__rev") * 100).cast("decimal(38,0)")
    return out.select(
        "years_open",
        "stores",
        "units",
        to_money("__rev").alias("revenue"),
        round_half_away(cents, F.col("stores") * F.lit(100), 2).alias("revenue_per_store"),
    ).orderBy(_asc("years_open"))


def run_revenue_by_store_age(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_store_age(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_weekday_revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    return weekday_revenue_by_location(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_sell_through_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sell_through_by_category(*_tables(spark, root, "toy_sales", "toy_inventory", "toy_products"))


def run_store_monthly_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return store_monthly_revenue_share(*_tables(spark, root, "toy_sales", "toy_products", "toy_stores"))


def run_stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    return stock_cover_days(*_tables(spark, root, "toy_sales", "toy_inventory"))
