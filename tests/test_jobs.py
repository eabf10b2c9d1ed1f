"""Jobs with storage or state: load-once batches, merges, streams, exports, estimates."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillpoint.plans import apps, cleaning, customers, loading, orders_table, retail
from tillpoint.schemas import MALL_INVOICES, RAW_ORDERS, TOY_INVENTORY, TOY_PRODUCTS, TOY_SALES, TOY_STORES
from tillpoint.sources import ingest, read_raw
from tillpoint.sources.versions import write_version
from tillpoint.streaming import jobs


def test_invoice_batch_loads_once(spark, scratch):
    invoices = read_raw(spark, data_dir("sf0.001"), "mall_invoices")
    table = f"{scratch}/invoices"
    first = loading.ingest_invoice_batch(invoices, table, "day").first()
    again = loading.ingest_invoice_batch(invoices, table, "day").first()
    assert first == again
    assert loading.read_invoice_table(spark, table).count() == invoices.count() == first["rows"]
    exact_nulls = invoices.filter(F.col("price").isNull()).count()
    assert first["null_price"] == exact_nulls


def test_sales_batch_report_and_partitions(spark, scratch):
    root = data_dir("sf0.001")
    sales, products, stores = (read_raw(spark, root, n) for n in ("toy_sales", "toy_products", "toy_stores"))
    table = f"{scratch}/sales"
    report = loading.ingest_sales_batch(sales, products, stores, table, "day").first()
    loading.ingest_sales_batch(sales, products, stores, table, "day")
    assert loading.read_sales_table(spark, table).count() == sales.count()
    unknown_stores = sales.join(stores.select("store_id").distinct(), "store_id", "left_anti").count()
    assert report["unknown_stores"] == unknown_stores
    assert report["null_units"] == sales.filter(F.col("units_sold").isNull()).count()
    month = spark.read.parquet(table).filter("year = 2023 AND month = 1")
    assert month.count() == sales.filter(F.year("date_of_transaction") == 2023).filter(
        F.month("date_of_transaction") == 1).count()


def test_inventory_snapshot_replaces_previous(spark, scratch):
    root = data_dir("sf0.001")
    inv, products, stores = (read_raw(spark, root, n) for n in ("toy_inventory", "toy_products", "toy_stores"))
    table = f"{scratch}/inventory"
    loading.replace_inventory_snapshot(inv, products, stores, table)
    report = loading.replace_inventory_snapshot(inv.limit(10), products, stores, table).first()
    assert loading.read_inventory_snapshot(spark, table).count() == 10 == report["rows"]


def drop_file(invoices, inbox, name):
    """Put these invoices into the folder as one file."""
    folder = f"{inbox}-{name}-{uuid.uuid4().hex}"
    invoices.sparkSession.createDataFrame(invoices.collect(), invoices.schema).coalesce(1).write.parquet(folder)
    Path(inbox).mkdir(exist_ok=True)
    Path(f"{inbox}/{name}.parquet").write_bytes(next(Path(folder).glob("part-*.parquet")).read_bytes())


def test_new_file_under_an_old_name_is_loaded(spark, scratch):
    invoices = read_raw(spark, data_dir("sf0.001"), "mall_invoices")
    for n in (5, 7):
        drop_file(invoices.limit(n), f"{scratch}/inbox", "today's invoices")
        loading.ingest_invoice_files(spark, f"{scratch}/inbox", f"{scratch}/invoices")
    assert loading.read_invoice_table(spark, f"{scratch}/invoices").count() == 12


def test_growing_folder_loads_each_file_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FILES_PER_BATCH", 2)
    invoices, inbox, table = read_raw(spark, data_dir("sf0.001"), "mall_invoices"), f"{scratch}/inbox", f"{scratch}/invoices"
    drop_file(invoices.limit(100), inbox, "a")
    assert len(loading.ingest_invoice_files(spark, inbox, table)) == 1
    for name in "bcd":
        drop_file(invoices.limit(10), inbox, name)
    assert len(loading.ingest_invoice_files(spark, inbox, table)) == 2
    assert loading.ingest_invoice_files(spark, inbox, table) == []
    assert loading.read_invoice_table(spark, table).count() == 130


def test_parts_of_one_file_are_batches_of_their_own(spark, scratch):
    invoices = read_raw(spark, data_dir("sf0.001"), "mall_invoices")
    female = F.coalesce(F.col("gender") == "Female", F.lit(False))
    with pytest.raises(TypeError):
        loading.ingest_invoice_batch(invoices, f"{scratch}/invoices")
    for name, part in (("f", invoices.where(female)), ("other", invoices.where(~female))):
        loading.ingest_invoice_batch(part, f"{scratch}/invoices", name)
    assert loading.read_invoice_table(spark, f"{scratch}/invoices").count() == invoices.count()


@pytest.mark.parametrize("step", ["ingest_invoice_batch", "write_report", "_record_batch"])
def test_load_stopped_midway_completes_when_run_again(spark, scratch, monkeypatch, step):
    invoices, inbox, table = read_raw(spark, data_dir("sf0.001"), "mall_invoices"), f"{scratch}/inbox", f"{scratch}/invoices"
    drop_file(invoices.limit(100), inbox, "a")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(ingest if step == "_record_batch" else loading, step, stop)
        with pytest.raises(KeyboardInterrupt):
            loading.ingest_invoice_files(spark, inbox, table)
    drop_file(invoices.limit(30), inbox, "b")
    assert len(loading.ingest_invoice_files(spark, inbox, table)) == 2
    assert loading.read_invoice_table(spark, table).count() == 130


def test_load_writes_few_files_per_month(spark, scratch):
    root = data_dir("sf0.01")
    sales, products, stores = (read_raw(spark, root, n) for n in ("toy_sales", "toy_products", "toy_stores"))
    loading.ingest_sales_batch(sales.repartition(16), products, stores, f"{scratch}/sales", "first")
    months = [len(list(m.glob("**/*.parquet"))) for m in Path(f"{scratch}/sales").glob("year=*/month=*")]
    assert months and max(months) <= ingest.FILES_PER_PARTITION


def _orders(spark, rows):
    return spark.createDataFrame(rows, RAW_ORDERS)


def test_upsert_keeps_latest_and_ignores_stale(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0, 123456)
    t1 = t0 + dt.timedelta(days=3)
    # made-up orders for the test
    base = (1, "C1", " Ann ", "", "2024-01-01", "Toys", "$10", "PayPal", "USA", "ny", "01/02/2020")
    corrected = (1, "C1", " Ann ", "", "2024-01-01", "Toys", "$12", "PayPal", "USA", "ny", "01/02/2020")
    table = f"{scratch}/orders"
    assert orders_table.merge_order_batch(_orders(spark, [(*base, t0)]), table, "b1")
    assert orders_table.merge_order_batch(_orders(spark, [(*corrected, t1), (None, *base[1:], t1)]), table, "b2")
    assert not orders_table.merge_order_batch(_orders(spark, [(*base, t0)]), table, "b2")
    orders_table.merge_order_batch(_orders(spark, [(*base, t0)]), table, "b3")
    rows = orders_table.current_orders(spark, table).collect()
    assert len(rows) == 1
    assert rows[0].order_amount == Decimal("12.00")
    assert rows[0].email == "unknown" and rows[0].payment_method == "pay pal" and rows[0].state == "new york"
    assert rows[0].signup_date == dt.date(2020, 1, 2)


def test_upsert_tie_on_arrival_prefers_greatest_raw_text(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    a = (5, "C1", "Ann", "a@x", "2024-01-01", "toys", "1", "cash", "us", "ca", None, t0)
    b = (5, "C1", "Ann", "a@x", "2024-01-01", "toys", "2", "cash", "us", "ca", None, t0)
    table = f"{scratch}/orders"
    orders_table.merge_order_batch(_orders(spark, [b]), table, "x")
    orders_table.merge_order_batch(_orders(spark, [a]), table, "y")
    assert orders_table.current_orders(spark, table).first().order_amount == Decimal("2.00")


def test_open_quarter_is_merged_again(spark, scratch):
    # made-up orders for the test
    base = ("C1", "Ann", "a@x", "2024-01-01", "toys", "1", "cash", "us", "ca", None)
    january = [(1, *base, dt.datetime(2024, 1, 9))]
    table = f"{scratch}/orders"
    orders_table.upsert_by_quarter(_orders(spark, january), table)
    later = _orders(spark, [*january, (2, *base, dt.datetime(2024, 2, 9)), (3, *base, dt.datetime(2024, 12, 31, 23))])
    assert sorted(r.order_id for r in orders_table.upsert_by_quarter(later, table).collect()) == [1, 2, 3]


def test_stopped_merge_keeps_earlier_orders(spark, scratch, monkeypatch):
    base = ("C1", "Ann", "a@x", "2024-01-01", "toys", "1", "cash", "us", "ca", None)
    table = f"{scratch}/orders"
    orders_table.merge_order_batch(_orders(spark, [(1, *base, dt.datetime(2024, 1, 9))]), table, "a")
    second = _orders(spark, [(2, *base, dt.datetime(2024, 1, 10))])

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(orders_table, "commit_version", stop)
        with pytest.raises(KeyboardInterrupt):
            orders_table.merge_order_batch(second, table, "b")
    assert [r.order_id for r in orders_table.current_orders(spark, table).collect()] == [1]
    assert orders_table.merge_order_batch(second, table, "b", compact_after=2)
    assert not orders_table.merge_order_batch(second, table, "b")
    assert sorted(r.order_id for r in orders_table.current_orders(spark, table).collect()) == [1, 2]


def test_delays_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (1, dt.date(2024, 3, 8), 1, 1, 2, dt.datetime(2024, 3, 15, 2, 30))
        late = retail.late_sales_report(spark.createDataFrame([row], TOY_SALES)).first()
        assert (late.max_delay_hours, late.late_rows) == (170, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_inventory_share_is_rounded_once(spark):
    # Three stores of one name hold 89 of 60,000 each: shares that add up to exactly 0.445 %.
    inventory = [(store, product, units) for store in (1, 2, 3) for product, units in ((1, 89), (2, 59_911))]
    products = [(1, "Kite", "Toys", "$1.00", "$2.00"), (2, "Ball", "Toys", "$1.00", "$2.00")]
    stores = [(store, "Twin", "A", "Mall", None) for store in (1, 2, 3)]
    got = retail.store_inventory_share(
        spark.createDataFrame(inventory, TOY_INVENTORY), spark.createDataFrame(products, TOY_PRODUCTS),
        spark.createDataFrame(stores, TOY_STORES), "Twin",
    )
    assert {r.product_name: r.pct_of_store_cost for r in got.collect()} == {"Kite": "0.45%", "Ball": "299.56%"}


def test_long_names_are_set_aside_whole(spark, scratch):
    listed = apps.run_app_name_length_violations(spark, data_dir("odd"), f"{scratch}/quarantine")
    aside = spark.read.parquet(f"{scratch}/quarantine")
    assert aside.count() == listed.count() > 0
    assert set(aside.columns) == set(read_raw(spark, data_dir("odd"), "app_listings").columns)


def test_migration_leaves_out_unknown_customers(spark):
    def invoice(customer, year):
        return ("I1", customer, "F", 30, "Books", 1, Decimal("1.00"), "Cash", dt.date(year, 5, 1), "Mall A")

    rows = [invoice(c, y) for c in (None, "C1") for y in (2021, 2022)]
    moves = customers.rfm_segment_migration(spark.createDataFrame(rows, MALL_INVOICES)).collect()
    assert [(r.year, r.customers) for r in moves] == [(2021, 1)]


def test_stream_restart_does_not_double_count(spark, scratch):
    root = data_dir("sf0.001")
    source = f"{root}/mall_invoices.parquet"
    changelog, ckpt = f"{scratch}/changes", f"{scratch}/ckpt"
    jobs._run(jobs.stream_spend_by_mall(spark, source, changelog, ckpt))
    first = sorted(jobs.current_totals(spark, changelog, ["shopping_mall", "year"], ["orders", "revenue", "invoices"]).collect())
    jobs._run(jobs.stream_spend_by_mall(spark, source, changelog, ckpt))
    again = sorted(jobs.current_totals(spark, changelog, ["shopping_mall", "year"], ["orders", "revenue", "invoices"]).collect())
    assert first == again
    assert sum(r.invoices for r in first) == read_raw(spark, root, "mall_invoices").count()


def test_streams_go_on_with_new_files_after_a_restart(spark, scratch):
    root = data_dir("sf0.001")
    keys, values = ["shopping_mall", "year"], ["orders", "revenue", "invoices"]
    invoices = read_raw(spark, root, "mall_invoices")
    source, changelog, ckpt = f"{scratch}/in", f"{scratch}/changes", f"{scratch}/ckpt"
    for arrived in (1, 2):
        invoices.repartition(3).write.mode("append").parquet(source)
        jobs._run(jobs.stream_spend_by_mall(spark, source, changelog, ckpt, files_per_trigger=2))
        totals = jobs.current_totals(spark, changelog, keys, values)
        expected = invoices.groupBy("shopping_mall", F.year("invoice_date").alias("year")).agg(
            (arrived * F.sum("quantity")).alias("orders"), (arrived * F.count("*")).alias("invoices")
        )
        assert set(totals.select(*keys, "orders", "invoices").collect()) == set(expected.select(*keys, "orders", "invoices").collect())
    assert spark.read.parquet(changelog).select("batch_id").distinct().count() == 4

    orders = read_raw(spark, root, "raw_orders")
    source, table, ckpt = f"{scratch}/orders", f"{scratch}/clean", f"{scratch}/clean-ckpt"
    for arrived in (1, 2):
        orders.repartition(2).write.mode("append").parquet(source)
        jobs._run(jobs.stream_clean_orders(spark, source, table, ckpt, files_per_trigger=1))
        assert spark.read.parquet(table).count() == arrived * orders.count()


def test_running_totals_are_the_same_after_compaction(spark, scratch, monkeypatch):
    """Two streams that restart with new files, with a compaction every second micro-batch."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    root = data_dir("sf0.001")
    sales, products, stores = (read_raw(spark, root, name) for name in ("toy_sales", "toy_products", "toy_stores"))
    source, months, days = f"{scratch}/in", f"{scratch}/months", f"{scratch}/days"
    expected = retail.monthly_revenue(sales, products, stores).select("year", "month", "revenue").collect()
    on_time = sales.where(~jobs.too_late()).groupBy("store_id", "date_of_transaction").agg(F.sum("units_sold"), F.count("*")).collect()
    for arrived in (1, 2):
        sales.repartition(3).write.mode("append").parquet(source)
        jobs._run(jobs.stream_monthly_revenue(spark, source, products, stores, months, f"{scratch}/c1", files_per_trigger=1))
        for query in jobs.stream_daily_store_units(spark, source, days, f"{scratch}/late", f"{scratch}/c2", files_per_trigger=1):
            jobs._run(query)
        totals = jobs.current_totals(spark, months, ["year", "month"], ["revenue"])
        assert set(totals.collect()) == {(y, m, r and arrived * r) for y, m, r in expected}
        units = jobs.current_totals(spark, days, ["store_id", "date_of_transaction"], ["units", "sale_rows"])
        assert set(units.collect()) == {(s, d, u if u is None else arrived * u, arrived * n) for s, d, u, n in on_time}
    assert jobs._changes(spark, days)[0] == 4


def test_a_stopped_compaction_changes_no_total(spark, scratch):
    log = f"{scratch}/changes"
    rows = [(None, 1, 0), ("a", 2, 0), ("a", 3, 1), ("b", 4, 2), (None, 5, 3), ("b", None, 4)]
    spark.createDataFrame(rows, "key string, total int, batch_id long").write.partitionBy("batch_id").parquet(log)
    read = lambda: set(jobs.current_totals(spark, log, ["key"], ["total"]).collect())
    expected = {(None, 5), ("a", 3), ("b", None)}
    assert read() == expected
    # Totals that were written but never listed, as after a stop.
    write_version(spark.createDataFrame([("a", 99, 1)], "key string, total int, batch_id long"), f"{log}_totals")
    assert read() == expected
    for before in (2, 2, 1, 4):
        jobs.compact_changelog(spark, log, ["key"], before)
        assert read() == expected
    # The micro-batch after the last compaction runs once more and replaces its own rows.
    jobs._changelog_writer(log, ["key"])(spark.createDataFrame([("b", 7)], "key string, total int"), 4)
    assert read() == {(None, 5), ("a", 3), ("b", 7)}


def test_late_lines_go_to_side_table(spark, scratch):
    root = data_dir("sf0.01")
    side, totals = jobs.stream_daily_store_units(
        spark, f"{root}/toy_sales.parquet", f"{scratch}/changes", f"{scratch}/late", f"{scratch}/ckpt"
    )
    jobs._run(side)
    jobs._run(totals)
    sales = read_raw(spark, root, "toy_sales")
    late = spark.read.parquet(f"{scratch}/late")
    counted = jobs.current_totals(spark, f"{scratch}/changes", ["store_id", "date_of_transaction"], ["units", "sale_rows"])
    assert late.count() + counted.agg(F.sum("sale_rows")).first()[0] == sales.count()
    assert late.filter(~jobs.too_late()).count() == 0


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    ts = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    # made-up rows with padding, quotes, commas, a line break and non-ASCII letters
    rows = [
        (1, "C1", "  Zoë, \"Z\" ", " ", "2024-01-01\n", "Home&Kitchen ", " $1,245.50 ", "", "U.S.", " NY ", None, ts),
        (2, None, "Łukasz", "a\\b", "03/04/2024", "x", "NaN", "Pay Pal", "usa", "Ohio", "", ts),
    ]
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    back = cleaning.csv_round_trip(raw, f"{scratch}/csv").orderBy("order_id").collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert [tuple(r) for r in back] == expected


def test_stage_copy_replaces_previous_copy(spark, scratch):
    raw = read_raw(spark, data_dir("sf0.001"), "raw_orders")
    path = f"{scratch}/stage"
    cleaning.stage_copy(raw, path)
    assert cleaning.stage_copy(raw, path).count() == raw.count()


def test_clean_orders_keeps_rows_and_has_no_shuffle(spark):
    raw = read_raw(spark, data_dir("odd"), "raw_orders")
    out = cleaning.clean_orders(raw)
    assert out.count() == raw.count()
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_customers_within_bounds(spark):
    inv = read_raw(spark, data_dir("sf0.01"), "mall_invoices")
    est = {r.shopping_mall: r.approx_customers for r in customers.approx_distinct_customers_by_mall(inv).collect()}
    exact = {r.shopping_mall: r.n for r in inv.groupBy("shopping_mall").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for mall, n in exact.items():
        assert est[mall] == n if n < 100 else abs(est[mall] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bounds(spark):
    raw = read_raw(spark, data_dir("sf0.01"), "raw_orders")
    got = {r.product_category: r for r in cleaning.approx_amount_quantiles(raw).collect()}
    amounts = raw.select(cleaning.category_clean().alias("c"), cleaning.amount_clean().alias("a")).collect()
    for cat, row in got.items():
        vals = sorted(a for c, a in amounts if c == cat and a is not None)
        assert row.amounts == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            if not vals:
                assert v is None
                continue
            target = -(-int(q * len(vals) * 10**6) // 10**6)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(vals) + 1


def test_heavy_products_reported(spark):
    sales = read_raw(spark, data_dir("odd"), "toy_sales")
    rows = sales.select("product_id", "units_sold").collect()
    total = sum(u for _, u in rows if u is not None)
    exact = {}
    for p, u in rows:
        if u is not None:
            exact[p] = exact.get(p, 0) + u
    got = {r.product_id: r.approx_units for r in retail.approx_top_selling_products(sales).collect()}
    for p, units in exact.items():
        if units > 0.015 * total:
            assert p in got
        if units < 0.005 * total:
            assert p not in got
    for p, units in got.items():
        assert abs(units - exact[p]) <= 0.005 * total


def test_rating_per_install_brute_force(spark):
    a = read_raw(spark, data_dir("sf0.01"), "app_listings")
    got = {r.app_name: r.average_rating_per_install for r in apps.rating_per_install(a).collect()}
    ratios = {}
    for r in a.select("app_name", "rating", "installs").collect():
        ratios.setdefault(r.app_name, [])
        if r.rating is not None and r.installs:
            ratios[r.app_name].append(Fraction(r.rating) / r.installs)
    for name, rs in ratios.items():
        exp = float(sum(rs) / len(rs)) if rs else None
        assert (got[name] is None) if exp is None else abs(got[name] - exp) <= 1e-12 * max(abs(exp), 1e-300)
    ordered = [v for v in (r.average_rating_per_install for r in apps.rating_per_install(a).collect())]
    nulls = [v for v in ordered if v is None]
    assert ordered[: len(nulls)] == nulls
    rest = ordered[len(nulls):]
    assert rest == sorted(rest, reverse=True)


def test_rfm_segments_cover_all_codes():
    from collections import Counter

    labels = Counter(label for label, codes in customers.SEGMENTS.items() for _ in codes)
    assert labels == Counter({"new customers": 2, "lost customers": 8, "regular customers": 6,
                              "loyal customers": 7, "top customers": 4})
    codes = [c for cs in customers.SEGMENTS.values() for c in cs]
    assert sorted(codes) == sorted(f"{a}{b}{c}" for a in "123" for b in "123" for c in "123")


def test_no_python_udfs_in_plans(spark):
    root = data_dir("sf0.001")
    for df in (retail.run_monthly_revenue_report(spark, root), customers.run_rfm_scores(spark, root),
               cleaning.run_clean_customer_orders(spark, root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_rated_tie_break_on_reviews(spark):
    rows = [(1, "a", "x", Decimal("5.00"), 10), (2, "b", "x", Decimal("5.00"), 30), (3, "c", "x", Decimal("4.00"), 99),
            (4, "d", None, Decimal("3.00"), None)]
    a = spark.createDataFrame(rows, "app_id long, app_name string, genres string, rating decimal(4,2), reviews long")
    assert sorted(r.app_name for r in apps.top_rated_per_genre(a).collect()) == ["a", "b", "d"]
    assert sorted(r.app_name for r in apps.top_rated_per_genre(a, tie_break="reviews").collect()) == ["b"]


def test_strict_cleaning_raises_on_junk(spark):
    # made-up raw orders for the test
    ts = dt.datetime(2024, 1, 1)
    ok = (1, "C", "n", "e", "2024-01-01", "x", "NaN", "cash", "us", "ca", "", ts)
    junk = (2, "C", "n", "e", "2024-01-01", "x", "abc", "cash", "us", "ca", "", ts)
    bad_date = (3, "C", "n", "e", "02/30/2024", "x", "1", "cash", "us", "ca", "", ts)
    assert cleaning.clean_orders(_orders(spark, [ok]), strict=True).count() == 1
    import pytest

    for row in (junk, bad_date):
        with pytest.raises(Exception):
            cleaning.clean_orders(_orders(spark, [row]), strict=True).collect()


def test_signup_from_order_date(spark):
    ts = dt.datetime(2024, 1, 1)
    row = (1, "C", "n", "e", "2021-03-04", "x", "1", "cash", "us", "ca", "05/06/2019", ts)
    df = _orders(spark, [row])
    assert cleaning.clean_orders(df).first().signup_date == dt.date(2019, 5, 6)
    assert cleaning.clean_orders(df, signup_from="order_date").first().signup_date == dt.date(2021, 3, 4)


def test_rfm_recency_direction_and_grain(spark):
    # made-up invoices: one customer on two dates, two others once
    rows = [("I1", "A", "F", 30, "c", 1, Decimal("10.00"), "Cash", dt.date(2023, 12, 31), "M"),
            ("I2", "B", "F", 30, "c", 1, Decimal("10.00"), "Cash", dt.date(2023, 12, 22), "M"),
            ("I3", "C", "F", 30, "c", 1, Decimal("10.00"), "Cash", dt.date(2023, 9, 23), "M"),
            ("I4", "C", "F", 30, "c", 1, Decimal("10.00"), "Cash", dt.date(2023, 9, 24), "M")]
    from tillpoint.schemas import MALL_INVOICES

    inv = spark.createDataFrame(rows, MALL_INVOICES)
    assert customers.rfm_base(inv).count() == 4
    assert customers.rfm_base(inv, grain="customer").count() == 3
    asc = {r.customer_id: r.rfm_recency for r in customers.rfm_tiles(customers.rfm_base(inv, grain="customer"), tie_break=["customer_id"]).collect()}
    high = {r.customer_id: r.rfm_recency for r in customers.rfm_tiles(customers.rfm_base(inv, grain="customer"), recent_is_high=True, tie_break=["customer_id"]).collect()}
    assert (asc["A"], asc["B"], asc["C"]) == (1, 2, 3)
    assert (high["A"], high["B"], high["C"]) == (3, 2, 1)


def test_update_recency_reads_month_names_and_keeps_unreadable(spark):
    from tillpoint.schemas import APP_LISTINGS

    def listing(app_id, category, month, year, rating):
        return (app_id, "a", category, rating, 0, 0, "Free", Decimal("0"), "Everyone", "Tools", None, month, year)

    rows = [
        listing(1, "TOOLS", " june ", "2020", Decimal("4.00")),
        listing(2, "TOOLS", "JUNE", "2020", Decimal("3.00")),
        listing(3, "TOOLS", "Juneteenth", "2020", None),
        listing(4, "TOOLS", None, "twenty", Decimal("5.00")),
        listing(5, None, "May", "2019", Decimal("2.50")),
    ]
    out = apps.app_update_recency(spark.createDataFrame(rows, APP_LISTINGS))
    got = {(r.category, r.update_year, r.update_month): (r.listings, r.average_rating, r.pct_of_category) for r in out.collect()}
    assert got == {
        ("TOOLS", 2020, 6): (2, Decimal("3.50"), Decimal("50.00")),
        ("TOOLS", 2020, None): (1, None, Decimal("25.00")),
        ("TOOLS", None, None): (1, Decimal("5.00"), Decimal("25.00")),
        (None, 2019, 5): (1, Decimal("2.50"), Decimal("100.00")),
    }


def test_sell_through_merges_spellings_and_counts_listed_ids(spark):
    from tillpoint.schemas import TOY_INVENTORY, TOY_PRODUCTS, TOY_SALES

    products = spark.createDataFrame(
        [
            (1, "Kite", "Outdoor Play", "$1.00 ", "$2.00 "),
            (2, "Ball", "outdoor play ", "1.00", "2.00"),
            (3, "Puzzle", "Learning", "1.00", "2.00"),
            (3, "Puzzle", "Learning", "1.00", "2.00"),
            (4, "Mystery", None, "1.00", "2.00"),
            (5, "Shelf warmer", "Board Games", "1.00", "2.00"),
            (6, "Never stocked", "Dolls", "1.00", "2.00"),
        ],
        TOY_PRODUCTS,
    )
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame(
        [
            (1, day, 1, 1, 3, None),
            (2, day, 1, 2, 1, None),
            (3, day, 1, 3, 2, None),
            (4, day, 1, 4, None, None),
            (5, day, 1, 99, 50, None),
            (6, day, 1, None, 7, None),
        ],
        TOY_SALES,
    )
    inventory = spark.createDataFrame(
        [(1, 1, 4), (1, 2, None), (1, 3, 2), (1, 4, 5), (1, 5, 10), (1, 6, 0), (1, 99, 1)], TOY_INVENTORY
    )
    rows = {r.product_category: r for r in retail.sell_through_by_category(sales, inventory, products).collect()}
    assert set(rows) == {"Outdoor Play", "Learning", None, "Board Games", "Dolls"}
    assert (rows["Outdoor Play"].units_sold, rows["Outdoor Play"].stock) == (4, 4)
    assert rows["Outdoor Play"].sell_through_pct == Decimal("50.00")
    # Product 3 is listed twice, so its sales and stock both count twice.
    assert (rows["Learning"].units_sold, rows["Learning"].stock) == (4, 4)
    assert (rows[None].units_sold, rows[None].stock, rows[None].sell_through_pct) == (0, 5, Decimal("0.00"))
    assert rows["Board Games"].sell_through_pct == Decimal("0.00")
    assert (rows["Dolls"].units_sold, rows["Dolls"].stock, rows["Dolls"].sell_through_pct) == (0, 0, None)


def test_weekday_revenue_names_iso_days_and_keeps_unknown_dates(spark):
    from tillpoint.schemas import TOY_PRODUCTS, TOY_SALES, TOY_STORES

    products = spark.createDataFrame([(1, "Kite", "Outdoor Play", "1.00", "$2.50 ")], TOY_PRODUCTS)
    stores = spark.createDataFrame([(1, "Kiddo Kingdom A 1", "A", "Mall", None)], TOY_STORES)
    sales = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), 1, 1, 2, None),
            (2, dt.date(2024, 1, 7), 1, 1, 1, None),
            (3, None, 1, 1, 1, None),
            (4, dt.date(2024, 1, 7), 2, 1, 9, None),
        ],
        TOY_SALES,
    )
    got = [tuple(r) for r in retail.weekday_revenue_by_location(sales, products, stores).collect()]
    assert got == [
        ("Mall", 1, "Monday", 2, Decimal("5.00"), Decimal("50.00")),
        ("Mall", 7, "Sunday", 1, Decimal("2.50"), Decimal("25.00")),
        ("Mall", None, None, 1, Decimal("2.50"), Decimal("25.00")),
    ]


def test_order_corrections_skip_repeats_and_use_first_arrival_month(spark):
    t = dt.datetime
    base = ("C1", "Ann", "a@example.com", "2024-01-05", "Books", "10", "Cash", "US", "NY", "2023-01-01")
    rows = [
        (1, *base, t(2024, 1, 31, 12)),
        (1, *base[:5], "12", *base[6:], t(2024, 2, 1, 0)),
        (2, *base, t(2024, 1, 10)),
        (2, *base, t(2024, 1, 10)),
        (3, *base, None),
        (None, *base, t(2024, 2, 2)),
        (None, *base, t(2024, 2, 4, 6)),
    ]
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    got = [tuple(r) for r in orders_table.order_corrections_report(raw).collect()]
    assert got == [
        (2024, 1, 2, 1, Decimal("50.00"), Decimal("12.00"), 0),
        (None, None, 1, 0, Decimal("0.00"), None, None),
    ]


def test_spend_by_age_band_edges_and_unknown_age(spark):
    from tillpoint.schemas import MALL_INVOICES

    day = dt.date(2023, 1, 1)
    rows = [
        ("I1", "C1", "F", 19, "Books", 1, Decimal("10.00"), "Cash", day, "Mall A"),
        ("I2", "C1", "F", 19, "Books", 2, Decimal("20.01"), "Cash", day, "Mall A"),
        ("I3", "C2", "M", 20, "Toys", 1, Decimal("5.00"), "Cash", day, "Mall B"),
        ("I4", "C3", None, None, "Toys", 1, None, "Cash", day, "Mall B"),
    ]
    invoices = spark.createDataFrame(rows, MALL_INVOICES)
    got = [tuple(r) for r in customers.spend_by_age_band(invoices).collect()]
    assert got == [
        (10, 19, 1, 2, 3, Decimal("30.01"), Decimal("15.01")),
        (20, 29, 1, 1, 1, Decimal("5.00"), Decimal("5.00")),
        (None, None, 1, 1, 1, None, None),
    ]


def test_apps_per_single_genre_splits_trims_and_skips_empty(spark):
    from tillpoint.schemas import APP_LISTINGS

    def listing(app_id, genres, rating, installs):
        return (app_id, "App", "GAME", rating, 0, installs, "Free", None, "Everyone", genres, None, None, None)

    rows = [
        listing(1, "Casual;Pretend Play", Decimal("4.00"), 100),
        listing(1, "Casual;Pretend Play", Decimal("4.00"), 100),
        listing(2, " Casual ; ", Decimal("3.01"), 10),
        listing(3, None, Decimal("5.00"), 1),
        listing(4, "Puzzle", None, None),
    ]
    got = [tuple(r) for r in apps.apps_per_single_genre(spark.createDataFrame(rows, APP_LISTINGS)).collect()]
    assert got == [
        ("Casual", 3, 2, 210, Decimal("3.67")),
        ("Pretend Play", 2, 1, 200, Decimal("4.00")),
        ("Puzzle", 1, 1, None, None),
    ]


def test_payment_mix_by_mall_shares_and_unknown_values(spark):
    from tillpoint.schemas import MALL_INVOICES

    day = dt.date(2023, 1, 1)

    def invoice(n, price, method, mall):
        return (n, "C1", "F", 30, "Books", 1, price, method, day, mall)

    rows = [
        invoice("I1", Decimal("30.00"), "Cash", "Mall A"),
        invoice("I2", Decimal("10.00"), "Cash", "Mall A"),
        invoice("I3", Decimal("20.00"), "Card", "Mall A"),
        invoice("I4", None, None, "Mall A"),
        invoice("I5", Decimal("5.00"), "Card", None),
    ]
    got = [tuple(r) for r in customers.payment_mix_by_mall(spark.createDataFrame(rows, MALL_INVOICES)).collect()]
    assert got == [
        ("Mall A", None, 1, None, None),
        ("Mall A", "Cash", 2, Decimal("40.00"), Decimal("66.67")),
        ("Mall A", "Card", 1, Decimal("20.00"), Decimal("33.33")),
        (None, "Card", 1, Decimal("5.00"), Decimal("100.00")),
    ]


def test_price_band_ratings_bounds_are_half_open(spark):
    from tillpoint.schemas import APP_LISTINGS

    def listing(app_id, price, rating):
        return (app_id, "App", "GAME", rating, 0, 10, "Paid", price, "Everyone", "Puzzle", None, None, None)

    rows = [
        listing(1, Decimal("0.00"), Decimal("4.00")),
        listing(2, Decimal("0.99"), Decimal("3.00")),
        listing(3, Decimal("1.00"), Decimal("5.00")),
        listing(4, Decimal("10.00"), None),
        listing(5, None, Decimal("2.00")),
        listing(6, Decimal("-1.00"), Decimal("1.00")),
    ]
    got = [tuple(r) for r in apps.price_band_ratings(spark.createDataFrame(rows, APP_LISTINGS)).collect()]
    d = Decimal
    assert got == [
        (d("0.00"), d("0.01"), 1, 1, 10, d("4.00")),
        (d("0.01"), d("1.00"), 1, 1, 10, d("3.00")),
        (d("1.00"), d("5.00"), 1, 1, 10, d("5.00")),
        (d("10.00"), None, 1, 1, 10, None),
        (None, None, 2, 2, 20, d("1.50")),
    ]


def test_ensure_table_creates_empty_and_keeps_existing_rows(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tillpoint.sources.tables import ensure_table

    schema = StructType([StructField("name", StringType()), StructField("part", LongType())])
    flat, parted = f"{scratch}/flat", f"{scratch}/parted"
    ensure_table(spark, flat, schema)
    ensure_table(spark, parted, schema, partition_by=["part"])
    assert spark.read.schema(schema).parquet(flat).count() == 0
    assert spark.read.schema(schema).parquet(parted).count() == 0
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.mode("append").partitionBy("part").parquet(parted)
    ensure_table(spark, parted, schema, partition_by=["part"])
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(parted).collect())
    assert got == [("a", 1), ("b", 2)]


def test_repeat_customers_by_mall_counts_per_mall(spark):
    from tillpoint.schemas import MALL_INVOICES

    day = dt.date(2023, 1, 1)

    def invoice(n, customer, mall):
        return (n, customer, "F", 30, "Books", 1, Decimal("1.00"), "Cash", day, mall)

    rows = [
        invoice("I1", "C1", "Mall A"),
        invoice("I1", "C1", "Mall A"),
        invoice("I2", "C1", "Mall B"),
        invoice("I3", "C2", "Mall A"),
        invoice("I4", None, "Mall A"),
        invoice("I5", "C3", None),
        invoice("I6", "C3", None),
    ]
    got = [tuple(r) for r in customers.repeat_customers_by_mall(spark.createDataFrame(rows, MALL_INVOICES)).collect()]
    assert got == [
        (None, 1, 1, Decimal("100.00"), Decimal("2.00")),
        ("Mall A", 2, 0, Decimal("0.00"), Decimal("1.00")),
        ("Mall B", 1, 0, Decimal("0.00"), Decimal("1.00")),
    ]


def test_full_years_between_counts_like_ages(spark):
    rows = [
        (dt.date(2020, 3, 15), dt.date(2023, 3, 14)),
        (dt.date(2020, 3, 15), dt.date(2023, 3, 15)),
        (dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
        (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
        (dt.date(2024, 1, 2), dt.date(2024, 1, 1)),
        (None, dt.date(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "opened date, sold date")
    got = [r[0] for r in df.select(retail.full_years_between(F.col("opened"), F.col("sold"))).collect()]
    assert got == [2, 3, 0, 1, -1, None]
