"""Every job with reference SQL returns what the SQL returns, in DuckDB, on two table folders.

Jobs are found by name: constant ``NAME_SQL`` in a ``*_sql`` module belongs
to ``run_name`` in the module beside it.  Rows compare as multisets; reports
with a fully determined order also compare in order.
"""

from __future__ import annotations

import importlib
from decimal import Decimal

import pytest

from tests.conftest import data_dir, duck

PAIRS = [
    ("tillpoint.plans.retail", "tillpoint.plans.retail_sql"),
    ("tillpoint.plans.apps", "tillpoint.plans.apps_sql"),
    ("tillpoint.plans.customers", "tillpoint.plans.customers_sql"),
    ("tillpoint.plans.cleaning", "tillpoint.plans.cleaning_sql"),
    ("tillpoint.plans.loading", "tillpoint.plans.loading_sql"),
    ("tillpoint.plans.orders_table", "tillpoint.plans.orders_table_sql"),
    ("tillpoint.plans.sales_mart", "tillpoint.plans.sales_mart_sql"),
    ("tillpoint.plans.accounts", "tillpoint.plans.accounts_sql"),
    ("tillpoint.streaming.jobs", "tillpoint.streaming.jobs_sql"),
]

# Reports whose row order is fully determined by their sort keys.
ORDERED = {
    "preview_products", "preview_stores", "preview_sales", "preview_inventory", "profit_by_category", "stock_by_product", "top_store_category_profit",
    "revenue_by_location", "monthly_revenue_report", "monthly_units_report", "top_store_product_revenue",
    "top_store_category_revenue", "top_inventory_cost", "store_inventory_share", "top_products_by_profit",
    "top_products_by_revenue", "category_averages", "apps_per_category", "apps_per_genre", "top_categories",
    "bottom_categories", "low_rated_genres", "spend_by_mall", "spend_by_gender", "spend_by_category",
    "spend_by_year_gender", "spend_by_year", "distinct_order_dates", "weekday_revenue_by_location",
    "sell_through_by_category", "order_corrections_report",
    "spend_by_age_band", "apps_per_single_genre", "payment_mix_by_mall",
    "price_band_ratings", "repeat_customers_by_mall",
    "revenue_by_store_age",
}

# Estimates checked against exact answers elsewhere, not against SQL.
APPROXIMATE = {"approx_distinct_customers_by_mall", "approx_order_amount_quantiles"}


def _cases():
    for mod_name, sql_name in PAIRS:
        sql_mod = importlib.import_module(sql_name)
        for const in sorted(vars(sql_mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[: -len("_SQL")].lower()
                if name not in APPROXIMATE:
                    yield pytest.param(mod_name, name, getattr(sql_mod, const), id=name)


def _norm(row):
    return tuple(float(round(v, 9)) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,name,sql", list(_cases()))
def test_job_matches_reference_sql(spark, folder, mod_name, name, sql):
    root = data_dir(folder)
    job = getattr(importlib.import_module(mod_name), f"run_{name}")
    df = job(spark, root)
    got = [_norm(r) for r in df.collect()]
    rel = duck(root).sql(sql)
    exp = [_norm(r) for r in rel.fetchall()]
    assert df.columns == list(rel.columns)
    assert sorted(got, key=repr) == sorted(exp, key=repr)
    if name in ORDERED:
        assert got == exp


def test_money_totals_are_decimal(spark):
    from tillpoint.plans import retail

    row = retail.run_total_revenue(spark, data_dir("sf0.001")).first()
    assert isinstance(row.revenue, Decimal)
