"""Customer spend and RFM (recency, frequency, monetary) segmentation of mall invoices.

Revenue here is the sum of the invoice ``price`` (an invoice total) and
"orders" or "sales" are the sum of ``quantity``.

RFM is scored at the grain of a customer *visit*: one row per customer,
gender, age, payment method, mall and invoice date.  Each of the three
measures is cut into three table-wide tiles with ``global_ntiles``, which only
looks for the rows at which tiles begin and never sorts the table.
With this grain recency is ascending, so tile 1 holds the most recent visits
while most ``1xx`` codes are labelled lost; ``rfm_customer_segments`` offers
the corrected grain (one row per customer) with recent buyers scored high.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.functions import round_half_away, rounded_mean, to_money
from tillpoint.operators import global_ntile, global_ntiles
from tillpoint.session import run_dir, stored
from tillpoint.sources import read_raw

AS_OF = "2024-01-01"
"""Date recency is measured to."""

VISIT_KEYS = ["customer_id", "gender", "age", "payment_method", "shopping_mall"]

# Segment label of each three-digit RFM code (recency, frequency, monetary digits).
SEGMENTS: dict[str, list[str]] = {
    "new customers": ["311", "312"],
    "lost customers": ["111", "112", "113", "121", "122", "131", "132", "133"],
    "regular customers": ["123", "211", "212", "221", "232", "313"],
    "loyal customers": ["213", "222", "223", "231", "321", "322", "331"],
    "top customers": ["233", "323", "332", "333"],
}


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def customer_overview(invoices: DataFrame) -> DataFrame:
    """The whole invoice table, unchanged."""
    return invoices.select("*")


def invoice_count(invoices: DataFrame) -> DataFrame:
    """Number of invoice rows."""
    return invoices.agg(F.count(F.lit(1)).alias("count"))


def customer_count(invoices: DataFrame) -> DataFrame:
    """Number of distinct non-NULL customer ids."""
    return invoices.agg(F.count_distinct("customer_id").alias("customers"))


def spend_by(invoices: DataFrame, keys: list[Column | str], quantity_name: str = "orders") -> DataFrame:
    """Items bought and money spent per group, highest revenue first."""
    out = invoices.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias(quantity_name),
        to_money(F.sum("price")).alias("revenue"),
    )
    names = [k if isinstance(k, str) else out.columns[i] for i, k in enumerate(keys)]
    return out.orderBy(_desc("revenue"), *[_asc(n) for n in names])


def spend_by_mall(invoices: DataFrame) -> DataFrame:
    return spend_by(invoices, ["shopping_mall"])


def spend_by_gender(invoices: DataFrame) -> DataFrame:
    return spend_by(invoices, ["gender"])


def spend_by_category(invoices: DataFrame) -> DataFrame:
    return spend_by(invoices, ["category"])


def spend_by_year_gender(invoices: DataFrame) -> DataFrame:
    return spend_by(invoices, [F.year("invoice_date").alias("year"), "gender"], "sales")


def spend_by_year(invoices: DataFrame) -> DataFrame:
    return spend_by(invoices, [F.year("invoice_date").alias("year")], "sales")


def approx_distinct_customers_by_mall(invoices: DataFrame, lg_k: int = 14) -> DataFrame:
    """Invoices and an HLL estimate of distinct customers per mall.

    The sketch is mergeable, so it is built partially on each partition and
    only ``2^lg_k`` registers per mall cross the network; small counts are
    kept exactly in the sketch's list mode.  ``lg_k=14`` gives about 0.8%
    relative standard error.
    """
    return invoices.groupBy("shopping_mall").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("bigint").alias("approx_customers"),
    )


# ---------------------------------------------------------------- RFM


def rfm_base(invoices: DataFrame, as_of: str = AS_OF, grain: str = "visit") -> DataFrame:
    """Recency (days to ``as_of``), frequency (units) and money per customer visit.

    ``grain="customer"`` groups on ``customer_id`` alone and measures recency
    from the customer's latest invoice.
    """
    if grain == "customer":
        out = invoices.groupBy("customer_id").agg(
            F.max("invoice_date").alias("__last"),
            F.sum("quantity").cast("bigint").alias("total_orders"),
            to_money(F.sum("price")).alias("revenue"),
        )
        return out.select(
            "customer_id",
            F.datediff(F.lit(as_of).cast("date"), F.col("__last")).cast("int").alias("last_date_order"),
            "total_orders",
            "revenue",
        )
    out = invoices.groupBy(*VISIT_KEYS, "invoice_date").agg(
        F.sum("quantity").cast("bigint").alias("total_orders"),
        to_money(F.sum("price")).alias("revenue"),
    )
    return out.select(
        *VISIT_KEYS,
        F.datediff(F.lit(as_of).cast("date"), F.col("invoice_date")).cast("int").alias("last_date_order"),
        "total_orders",
        "revenue",
    )


def rfm_tiles(base: DataFrame, k: int = 3, recent_is_high: bool = False, tie_break: list[str] | None = None) -> DataFrame:
    """Three independent table-wide ``k``-tiles on recency, frequency and money.

    Each measure sorts ascending with NULLs last (recency descending when
    ``recent_is_high``), ties broken by ``tie_break`` ascending, NULLs last.
    """
    ties = [F.col(c) for c in (tie_break or [*VISIT_KEYS, "last_date_order"])]
    days = F.col("last_date_order")
    measures = {
        "rfm_recency": [-days if recent_is_high else days, *ties],
        "rfm_frequency": [F.col("total_orders"), *ties],
        "rfm_monetary": [F.col("revenue"), *ties],
    }
    return global_ntiles(stored(base, "rfm-base"), measures, k)


def rfm_code() -> Column:
    """The three tile digits as text, recency first."""
    return F.concat_ws("", F.col("rfm_recency"), F.col("rfm_frequency"), F.col("rfm_monetary"))


def rfm_scores(tiles: DataFrame) -> DataFrame:
    """Add the summed score (3 to 9) and the three-digit code."""
    return tiles.withColumns(
        {
            "rfm_score": (F.col("rfm_recency") + F.col("rfm_frequency") + F.col("rfm_monetary")).cast("int"),
            "rfm": rfm_code(),
        }
    )


def segment_of(code: Column, segments: Mapping[str, list[str]] = SEGMENTS) -> Column:
    """Segment label of an RFM code; codes in no list give NULL."""
    pairs = []
    for label, codes in segments.items():
        for c in codes:
            pairs.extend([F.lit(c), F.lit(label)])
    return F.try_element_at(F.create_map(*pairs), code)


def rfm_segments(scores: DataFrame, segments: Mapping[str, list[str]] = SEGMENTS) -> DataFrame:
    """Label each code with its segment."""
    return scores.withColumn("rfm_segment", segment_of(F.col("rfm"), segments))


def rfm_customer_segments(invoices: DataFrame, as_of: str = AS_OF, k: int = 3) -> DataFrame:
    """RFM segments at one row per customer, recent buyers in the high recency tile."""
    base = rfm_base(invoices, as_of, grain="customer")
    tiles = rfm_tiles(base, k, recent_is_high=True, tie_break=["customer_id"])
    out = tiles.withColumn("rfm", rfm_code()).withColumn("rfm_segment", segment_of(F.col("rfm")))
    return out.select(
        "customer_id", "last_date_order", "total_orders", "revenue",
        "rfm_recency", "rfm_frequency", "rfm_monetary", "rfm", "rfm_segment",
    )


# ---------------------------------------------------------------- jobs over a table folder


def _invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "mall_invoices")


def run_customer_overview(spark: SparkSession, root: str) -> DataFrame:
    return customer_overview(_invoices(spark, root))


def run_invoice_count(spark: SparkSession, root: str) -> DataFrame:
    return invoice_count(_invoices(spark, root))


def run_customer_count(spark: SparkSession, root: str) -> DataFrame:
    return customer_count(_invoices(spark, root))


def spend_by_age_band(invoices: DataFrame, width: int = 10) -> DataFrame:
    """Customers, invoices and spend per band of ``width`` years of age, youngest first.

    A band runs from ``age_from`` (a multiple of ``width``) to ``age_to``;
    unknown ages form one band with NULL bounds.  ``customers`` counts
    distinct ids, which Spark plans as a partial aggregate on (band, id), so
    a customer buying everywhere adds one row per task, not one per invoice.
    ``avg_invoice`` is the exact mean invoice total, rounded once.
    """
    start = (F.floor(F.col("age") / F.lit(width)) * F.lit(width)).cast("int")
    out = invoices.groupBy(start.alias("age_from")).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("quantity").cast("bigint").alias("orders"),
        to_money(F.sum("price")).alias("revenue"),
        rounded_mean("price", 2, dtype="decimal(19,2)").alias("avg_invoice"),
    )
    return out.select(
        "age_from", (F.col("age_from") + F.lit(width - 1)).alias("age_to"), *out.columns[1:]
    ).orderBy(_asc("age_from"))


def payment_mix_by_mall(invoices: DataFrame) -> DataFrame:
    """Invoices and revenue per mall and payment method, with the method's share of the mall's revenue.

    Invoices are summed per (mall, method) during the scan; the mall totals
    are a window over those few rows per mall, never over the invoices.
    ``pct_of_mall`` is rounded half away from zero to two places.
    """
    per = invoices.groupBy("shopping_mall", "payment_method").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("price").alias("__rev")
    )
    per = per.withColumn("__total", F.sum("__rev").over(Window.partitionBy("shopping_mall")))
    cents = (F.col("__rev") * 100).cast("decimal(38,0)")
    total_cents = (F.col("__total") * 100).cast("decimal(38,0)")
    out = per.select(
        "shopping_mall",
        "payment_method",
        "invoices",
        to_money("__rev").alias("revenue"),
        round_half_away(cents * F.lit(100), total_cents, 2).alias("pct_of_mall"),
    )
    return out.orderBy(_asc("shopping_mall"), _desc("revenue"), _asc("payment_method"))


def repeat_customers_by_mall(invoices: DataFrame) -> DataFrame:
    """Per mall: customers, how many came back (two or more invoices there), and invoices per customer.

    Invoices without a customer id belong to no customer and are left out, and
    an invoice that is stored twice counts once.  Invoices are first counted per (mall, customer), aggregated partially in
    each task, so a customer who buys everywhere adds one row per task and
    mall; the mall figures are then sums over those rows.  ``pct_repeat`` and
    ``invoices_per_customer`` are rounded half away from zero to two places.
    """
    per_customer = (
        invoices.filter(F.col("customer_id").isNotNull())
        .groupBy("shopping_mall", "customer_id")
        .agg(F.count_distinct("invoice_number").alias("__n"))
    )
    out = per_customer.groupBy("shopping_mall").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("__n") > 1, F.lit(1))).alias("repeat_customers"),
        F.sum("__n").alias("invoices"),
    )
    return out.select(
        "shopping_mall",
        "customers",
        "repeat_customers",
        round_half_away(F.col("repeat_customers") * F.lit(100), F.col("customers"), 2).alias("pct_repeat"),
        round_half_away(F.col("invoices"), F.col("customers"), 2).alias("invoices_per_customer"),
    ).orderBy(_desc("pct_repeat"), _asc("shopping_mall"))


def basket_category_pairs(invoices: DataFrame) -> DataFrame:
    """How many baskets hold both of two categories; a basket is what one customer buys on one day.

    A basket is reduced to its set of categories, of which there are few, so a
    busy customer's day never grows beyond that.
    """
    known = invoices.dropna(subset=["customer_id", "invoice_date", "category"])
    baskets = known.groupBy("customer_id", "invoice_date").agg(F.collect_set("category").alias("all"))
    first = baskets.where(F.size("all") > 1).select("all", F.explode("all").alias("category_a"))
    pairs = first.select("category_a", F.explode(F.filter("all", lambda c: c > F.col("category_a"))).alias("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("baskets"))


def run_basket_category_pairs(spark: SparkSession, root: str) -> DataFrame:
    return basket_category_pairs(_invoices(spark, root))


def run_spend_by_mall(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_mall(_invoices(spark, root))


def run_spend_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_gender(_invoices(spark, root))


def run_spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_category(_invoices(spark, root))


def run_spend_by_year_gender(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_year_gender(_invoices(spark, root))


def run_spend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_year(_invoices(spark, root))


def run_approx_distinct_customers_by_mall(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_customers_by_mall(_invoices(spark, root))


def run_rfm_base(spark: SparkSession, root: str) -> DataFrame:
    return rfm_base(_invoices(spark, root)).orderBy(_asc("last_date_order"))


def run_rfm_tiles(spark: SparkSession, root: str) -> DataFrame:
    return rfm_tiles(rfm_base(_invoices(spark, root)))


def run_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return rfm_scores(rfm_tiles(rfm_base(_invoices(spark, root))))


def run_rfm_segmentation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Visit-grain RFM segments, written as the segment table and read back."""
    out_dir = out_dir or run_dir(spark, "rfm_segmentation")
    seg = rfm_segments(rfm_scores(rfm_tiles(rfm_base(_invoices(spark, root)))))
    seg.write.mode("overwrite").parquet(f"{out_dir}/rfm_segments")
    return spark.read.parquet(f"{out_dir}/rfm_segments")


def run_rfm_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return rfm_customer_segments(_invoices(spark, root))


# ---------------------------------------------------------------- cohorts and migration


def customer_retention_by_cohort(invoices: DataFrame) -> DataFrame:
    """Customers by month of first visit, and how many of them buy again each later month.

    One scan and one shuffle by customer: each customer's set of active
    months is built with partial aggregation, so a customer with a third of
    all invoices ships one small set per task, and the set is bounded by the
    months of history, not by the invoices.  Exploding the sets gives (cohort,
    months since) pairs that are counted with a second partial aggregate;
    the cohort sizes are the month-0 counts, found by a window over the few
    rows of each cohort.
    """
    months = (
        invoices.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("invoice_date", "month")).alias("__months"))
    )
    cohorts = months.select(F.array_min("__months").alias("__cohort"), F.explode("__months").alias("__month"))
    since = F.months_between(F.col("__month"), F.col("__cohort")).cast("int")
    active = cohorts.groupBy("__cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("__cohort"))
    out = active.withColumn("cohort_customers", size)
    return out.select(
        F.year("__cohort").alias("cohort_year"),
        F.month("__cohort").alias("cohort_month"),
        "months_since",
        "customers",
        "cohort_customers",
        round_half_away(F.col("customers") * F.lit(100), F.col("cohort_customers"), 2).alias("retention_pct"),
    )


def yearly_customer_segments(invoices: DataFrame, k: int = 3) -> DataFrame:
    """Customer-grain RFM segments computed separately for each invoice year.

    Recency is days from the customer's last invoice of the year to 1 January
    of the next year, scored high for recent buyers; tiles are within the year.
    Invoices without a customer id belong to no customer and are left out.
    """
    dated = invoices.filter(F.col("invoice_date").isNotNull() & F.col("customer_id").isNotNull()).withColumn("year", F.year("invoice_date"))
    base = dated.groupBy("year", "customer_id").agg(
        F.max("invoice_date").alias("__last"),
        F.sum("quantity").cast("bigint").alias("total_orders"),
        to_money(F.sum("price")).alias("revenue"),
    )
    base = base.withColumn(
        "last_date_order", F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.col("__last")).cast("int")
    ).drop("__last")
    ties = [_asc("customer_id")]
    out = global_ntile(base, [F.col("last_date_order").desc_nulls_last(), *ties], k, "rfm_recency", partition_by=["year"])
    out = global_ntile(out, [_asc("total_orders"), *ties], k, "rfm_frequency", partition_by=["year"])
    out = global_ntile(out, [_asc("revenue"), *ties], k, "rfm_monetary", partition_by=["year"])
    return out.withColumn("rfm_segment", segment_of(rfm_code()))


def rfm_segment_migration(invoices: DataFrame) -> DataFrame:
    """How many customers move from each segment in one year to each segment the next year.

    A customer has one row per active year, so ``lead`` over a customer's
    years reads the following year's segment from a window of a few rows;
    only pairs of consecutive years count.
    """
    seg = yearly_customer_segments(invoices).select("year", "customer_id", "rfm_segment")
    by_customer = Window.partitionBy("customer_id").orderBy("year")
    paired = seg.select(
        "year",
        F.col("rfm_segment").alias("from_segment"),
        F.lead("year").over(by_customer).alias("__next_year"),
        F.lead("rfm_segment").over(by_customer).alias("to_segment"),
    )
    moves = paired.filter(F.col("__next_year") == F.col("year") + 1)
    return moves.groupBy("year", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def run_customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention_by_cohort(_invoices(spark, root))


def run_rfm_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segment_migration(_invoices(spark, root))


def run_spend_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_age_band(_invoices(spark, root))


def run_payment_mix_by_mall(spark: SparkSession, root: str) -> DataFrame:
    return payment_mix_by_mall(_invoices(spark, root))


def run_repeat_customers_by_mall(spark: SparkSession, root: str) -> DataFrame:
    return repeat_customers_by_mall(_invoices(spark, root))
