"""Customer accounts against a search in plain Python, and forecasts against the plain mean."""

from __future__ import annotations

import random
from datetime import date

from tests.conftest import data_dir
from tillpoint.operators import linked_groups
from tillpoint.plans.accounts import customer_identity_groups
from tillpoint.plans.forecasts import product_demand_forecast, run_product_demand_forecast


def smallest_reachable(pairs):
    """Smallest member of each member's group, by walking from member to member."""
    keys, members = {}, {}
    for member, key in pairs:
        keys.setdefault(member, set()).add(key)
        members.setdefault(key, set()).add(member)
    found = {}
    for start in sorted(keys):
        waiting = [start]
        while waiting:
            member = waiting.pop()
            if member not in found:
                found[member] = start
                waiting += [other for key in keys[member] for other in members[key]]
    return found


def test_groups_of_random_links(spark):
    draw = random.Random(4)
    pairs = [(draw.randrange(400), draw.randrange(350)) for _ in range(520)]
    got = dict(map(tuple, linked_groups(spark.createDataFrame(pairs, "member int, key int"), "member", "key").collect()))
    want = smallest_reachable(pairs)
    alone = {member for member in want if list(want.values()).count(want[member]) == 1}
    assert got == {member: group for member, group in want.items() if member not in alone}


def test_accounts_over_a_long_chain_and_a_common_address(spark):
    # Made-up addresses: a chain of 300 ids, an address that 2,000 ids use, and texts that link nobody.
    chain = [(f"c{n + step:04d}", f"{' ' * step}Link{n}@Example.org") for n in range(300) for step in (0, 1)]
    crowd = [(f"s{n:04d}", "shop@example.org") for n in range(2000)]
    others = [("x1", None), ("x2", ""), ("x3", "none"), ("x4", "none"), (None, "shop@example.org"), ("x5", "\tshop@example.org"), ("S0000", "a@b"), ("X1", "É@b"), ("X2", "é@b ")]
    rows = [*chain, *crowd, *others, *crowd[:5]]
    random.Random(1).shuffle(rows)
    got = {row.customer_id: row.account_id for row in customer_identity_groups(spark.createDataFrame(rows, "customer_id string, email string")).collect()}
    want = {f"c{n:04d}": "c0000" for n in range(301)} | {f"s{n:04d}": "s0000" for n in range(2000)}
    assert got == want | {name: name for name in ("x1", "x2", "x3", "x4", "x5", "S0000", "X1")} | {"X2": "X1"}


def errors(rows, sales, latest):
    """Total error of the forecasts for the latest month, and of each product's mean month."""
    months = sorted({(day.year, day.month) for _, day, _ in sales})
    count = (latest[0] - months[0][0]) * 12 + latest[1] - months[0][1]
    before, real = {}, {}
    for product, day, units in sales:
        place = real if (day.year, day.month) == latest else before
        place[product] = place.get(product, 0) + (units or 0)
    tried = {row.product_id: row for row in rows if (row.year, row.month) == latest}
    assert tried.keys() == before.keys()
    assert all(row.units == real.get(product, 0) and row.forecast_units >= 0 for product, row in tried.items())
    return sum(abs(row.forecast_units - row.units) for row in tried.values()), sum(abs(before[p] / count - real.get(p, 0)) for p in before)


def forecast(spark, sales):
    return product_demand_forecast(spark.createDataFrame(sales, "product_id long, date_of_transaction date, units_sold int")).collect()


def test_forecasts_of_trend_season_and_gaps(spark):
    draw = random.Random(2)
    steady = lambda product, at: 40 + product
    growing = lambda product, at: 10 + 4 * at + product
    seasonal = lambda product, at: 200 if at % 12 in (10, 11) else 20
    gaps = lambda product, at: 30 if (at + product) % 3 else 0
    for shape, gain in ((steady, 1.1), (growing, 0.4), (seasonal, 0.5), (gaps, 1.1)):
        sales = []
        for product in range(30):
            for at in range(24):
                units = max(shape(product, at) + draw.randint(-3, 3), 0)
                if units > 3:
                    sales += [(product, date(2022 + at // 12, at % 12 + 1, 5), units), (product, date(2022 + at // 12, at % 12 + 1, 9), None)]
        own, mean = errors(forecast(spark, sales), sales, (2023, 12))
        assert own <= gain * mean, shape


def test_forecasts_of_short_histories(spark):
    assert forecast(spark, []) == [] and forecast(spark, [(None, date(2024, 1, 1), 1), (1, None, 1)]) == []
    row, = forecast(spark, [(1, date(2023, 12, 3), 4), (1, date(2023, 12, 9), 2)])
    assert tuple(row) == (1, 2024, 1, 6.0, None)
    rows = forecast(spark, [(1, date(2023, 12, 3), 4), (2, date(2024, 1, 3), 5)])
    assert sorted(map(tuple, rows), key=str) == [(1, 2024, 1, 4.0, 0), (1, 2024, 2, 2.0, None), (2, 2024, 2, 2.5, None)]


def test_forecasts_of_the_sales_table(spark):
    for folder in ("sf0.01", "odd"):
        sales = [tuple(row) for row in spark.read.parquet(f"{data_dir(folder)}/toy_sales.parquet").select("product_id", "date_of_transaction", "units_sold").dropna(subset=["product_id", "date_of_transaction"]).collect()]
        rows = run_product_demand_forecast(spark, data_dir(folder)).collect()
        latest = max((day.year, day.month) for _, day, _ in sales)
        own, mean = errors(rows, sales, latest)
        assert own <= 1.1 * mean
        assert len({(row.product_id, row.year, row.month) for row in rows}) == len(rows)
        assert {row.product_id for row in rows if row.units is None} == {product for product, _, _ in sales}
        print(folder, own / mean)
