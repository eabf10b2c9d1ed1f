"""Forecasts of next month's sales per product, with a trial on the latest month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import stored
from tillpoint.sources import read_raw

TRIAL_MONTHS = 6
"""Months on which the ways to forecast are compared before one is chosen."""

CLEAR_GAIN = 0.9
"""Share of the plain mean's error that another way must stay below to be chosen over it."""


def monthly_history(sales: DataFrame) -> DataFrame:
    """Per product: ``units`` of every month from the table's first to its last, and where its own sales begin.

    Months are numbered from 0; ``first_month`` is the table's first one as months
    since year 0, ``own_start`` the number of the product's first.  Months without sales hold 0.
    """
    number = F.year("date_of_transaction") * 12 + F.month("date_of_transaction") - 1
    dated = sales.where("product_id IS NOT NULL AND date_of_transaction IS NOT NULL")
    monthly = dated.groupBy("product_id", number.alias("month")).agg(F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"))
    monthly = stored(monthly, "monthly-units")
    # A product has at most one entry a month here, so its list stays short however often it sells.
    found = monthly.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"), F.min("month").alias("start"))
    span = monthly.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    units = F.transform(F.sequence("first_month", "last_month"), lambda month: F.coalesce(F.try_element_at("sold", month), F.lit(0)).cast("double"))
    return found.join(F.broadcast(span)).select("product_id", "first_month", (F.col("start") - F.col("first_month")).alias("own_start"), units.alias("units"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _forecasts(months: Column) -> dict[str, Column]:
    """Ways to forecast the month after the first ``months`` ones of ``units``."""
    past = F.slice("units", F.lit(1), months)
    mean = _sum(past) / months
    last = lambda n: F.slice("units", F.greatest(months - n, F.lit(0)) + 1, F.least(months, F.lit(n)))
    recent = _sum(last(3)) / F.least(months, F.lit(3))
    # The least-squares line through all months, read one month further on.
    middle = (months - 1) / 2
    slope = 12 * (_sum(F.transform(past, lambda x, at: at * x)) - middle * _sum(past)) / (months * (months * months - 1))
    line = F.when(months > 2, F.greatest(mean + slope * (months - middle), F.lit(0.0))).otherwise(mean)
    # The same month of last year, moved by how much the last three months differ from those a year before.
    year_ago = F.get("units", months - 12)
    growth = F.try_divide(_sum(last(3)), _sum(F.slice("units", F.greatest(months - 14, F.lit(1)), F.lit(3))))
    season = F.when(months >= 15, year_ago * F.least(F.coalesce(growth, F.lit(1.0)), F.lit(4.0))).otherwise(mean)
    smooth = F.aggregate(past, mean, lambda level, x: 0.7 * level + 0.3 * x)
    ways = {"mean": mean, "recent": recent, "line": line, "season": season, "smooth": smooth}
    return {name: F.greatest(way, F.lit(0.0)) for name, way in ways.items()}


def _best_way(history: DataFrame, months: int) -> str:
    """The way that came closest, over all products, in the last months before the one after ``months``."""
    trials = [at for at in range(months - TRIAL_MONTHS, months) if at > 0]
    if not trials:
        return "mean"
    tried = history.select("units", F.explode(F.array(*map(F.lit, trials))).alias("at"))
    errors = {name: F.sum(F.abs(way - F.get("units", F.col("at")))).alias(name) for name, way in _forecasts(F.col("at")).items()}
    found = tried.agg(*errors.values()).first().asDict()
    best = min(found, key=found.get)
    return best if found[best] < CLEAR_GAIN * found["mean"] else "mean"


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Units per product in the table's latest month and the one after it, as forecast from the months before.

    ``units`` holds the real sales of the latest month, NULL for the month after it.
    Several simple ways to forecast are tried on the months before the one in question; the
    one with the smallest total error forecasts all products, or the mean month where none is clearly better.  The trial for the latest
    month sees no sale of that month.  A product that is new in the latest month has only the
    second row.  Sales without a product or a date are left out; no sales give no rows.
    """
    history = stored(monthly_history(sales), "product-history")
    first = history.select("first_month", F.size("units").alias("months")).first()
    if first is None:
        return history.select("product_id", *[F.lit(None).cast("int").alias(name) for name in ("year", "month")], F.lit(None).cast("double").alias("forecast_units"), F.lit(None).cast("bigint").alias("units"))

    def forecast(months: int, units: Column) -> DataFrame:
        number = first.first_month + months
        way = _forecasts(F.lit(months))[_best_way(history, months)]
        return history.where(F.col("own_start") < months).select(
            "product_id", F.lit(number // 12).alias("year"), F.lit(number % 12 + 1).alias("month"), way.alias("forecast_units"), units.cast("bigint").alias("units")
        )

    after = forecast(first.months, F.lit(None))
    if first.months == 1:
        return after
    return forecast(first.months - 1, F.element_at("units", -1)).unionByName(after)


def run_product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return product_demand_forecast(read_raw(spark, root, "toy_sales"))
