"""Cleaning of the raw, all-text web-shop order feed ``raw_orders``.

Each step is a column expression; ``clean_orders`` chains them into one
projection, so the whole pipeline is a single scan with no shuffle and the
raw table is never modified.  Steps, in order:

* trim ``customer_name``; trim and lower-case category, payment, country, state;
* map category, country, state and payment spellings to one form each;
* blank amounts recorded as ``nan`` (any case) and parse the rest as money;
* parse both date columns by the shape of their text;
* fill a NULL or empty email or payment method with ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions import canonicalize, fill_missing, null_sentinels, parse_date_by_shape, parse_money, trim_lower, trim_spaces
from tillpoint.functions.money import unreadable_money
from tillpoint.schemas import CLEAN_ORDERS, RAW_ORDERS
from tillpoint.session import run_dir
from tillpoint.sources import read_raw
from tillpoint.sources.csv import read_csv, write_csv

# Misspelled product categories and their canonical spelling.
CATEGORY_SYNONYMS = {"electrnics": "electronics", "home&kitchen": "home & kitchen"}

# Spellings of the United States.
COUNTRY_SYNONYMS = {"usa": "united states", "us": "united states", "u.s.": "united states"}

# State abbreviations and their full names.
STATE_SYNONYMS = {"ca": "california", "ny": "new york", "tx": "texas", "pa": "pennsylvania"}

# Payment method spellings ('pay pal' keeps its space, as the feed's owners write it).
PAYMENT_SYNONYMS = {"creditcard": "credit card", "paypal": "pay pal"}

# Order dates known to be impossible, blanked before parsing.
INVALID_DATE_SENTINELS = ["2023-13-01"]

MISSING = "unknown"

AUDITED_COLUMNS = [
    "customer_id", "customer_name", "email", "order_date", "product_category",
    "order_amount", "payment_method", "country", "state", "signup_date",
]


# ---------------------------------------------------------------- column steps


def category_clean(c: Column | str = "product_category") -> Column:
    return canonicalize(trim_lower(c), CATEGORY_SYNONYMS)


def country_clean(c: Column | str = "country") -> Column:
    return canonicalize(trim_lower(c), COUNTRY_SYNONYMS)


def state_clean(c: Column | str = "state") -> Column:
    return canonicalize(trim_lower(c), STATE_SYNONYMS)


def payment_clean(c: Column | str = "payment_method") -> Column:
    return canonicalize(trim_lower(c), PAYMENT_SYNONYMS)


def amount_clean(c: Column | str = "order_amount", strict: bool = False) -> Column:
    """NULL for 'nan' in any case (untrimmed), else parsed money.

    With ``strict=True`` other non-empty text that does not parse fails the
    job instead of becoming NULL.
    """
    blanked = null_sentinels(c, ["nan"], ignore_case=True)
    parsed = parse_money(blanked)
    if not strict:
        return parsed
    bad = unreadable_money(blanked)
    message = F.concat(F.lit("unreadable amount: "), blanked)
    return F.when(bad, F.raise_error(message).cast("decimal(18,2)")).otherwise(parsed)


# ---------------------------------------------------------------- single steps


def orders_overview(raw: DataFrame) -> DataFrame:
    """The raw table, unchanged."""
    return raw.select("*")


def standardize_text(raw: DataFrame) -> DataFrame:
    """Trim names; trim and lower-case category, payment, country and state."""
    return raw.withColumns(
        {
            "customer_name": trim_spaces("customer_name"),
            "product_category": trim_lower("product_category"),
            "payment_method": trim_lower("payment_method"),
            "country": trim_lower("country"),
            "state": trim_lower("state"),
        }
    )


def normalize_categories(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", category_clean().alias("product_category"))


def normalize_country(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", country_clean().alias("country"))


def normalize_state(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", state_clean().alias("state"))


def normalize_payment(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", payment_clean().alias("payment_method"))


def null_nan_amounts(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", null_sentinels("order_amount", ["nan"], ignore_case=True).alias("order_amount"))


def parse_order_amounts(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", parse_money("order_amount").alias("order_amount"))


def unreadable_amounts(raw: DataFrame) -> DataFrame:
    """Rows whose non-empty amount text does not parse (``nan`` included)."""
    return raw.filter(unreadable_money("order_amount")).select("order_id", "order_amount")


def null_invalid_dates(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", null_sentinels("order_date", INVALID_DATE_SENTINELS).alias("order_date"))


def distinct_order_dates(raw: DataFrame) -> DataFrame:
    """Distinct raw order date strings, text ascending, NULL last."""
    return raw.select("order_date").distinct().orderBy(F.col("order_date").asc_nulls_last())


def order_date_texts(raw: DataFrame) -> DataFrame:
    """Every distinct text of both date columns, its number of rows and the date it is read as.

    Shows which layouts cleaning turns into NULL.  Both columns come from one
    scan: each row adds one text per column, summed in each task first.
    """
    texts = F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_text")) for name in ("order_date", "signup_date")
    ]))
    counts = raw.select(texts).groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("parsed_date", parse_date_by_shape("raw_text"))


def parse_order_dates(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", parse_date_by_shape("order_date").alias("order_date"))


def parse_signup_dates(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", parse_date_by_shape("signup_date").alias("signup_date"))


def fill_missing_contacts(raw: DataFrame) -> DataFrame:
    """Email as stored unless NULL or ''; payment trimmed and lower-cased, then filled."""
    return raw.select(
        "order_id",
        fill_missing("email", MISSING).alias("email"),
        fill_missing(trim_lower("payment_method"), MISSING).alias("payment_method"),
    )


# ---------------------------------------------------------------- the whole pipeline


def clean_orders(
    raw: DataFrame, signup_from: str = "signup_date", carry: tuple[str, ...] = (), strict: bool = False
) -> DataFrame:
    """Typed, standardised orders: one row per raw row, none added, dropped or merged.

    ``signup_from="order_date"`` copies the cleaned order date into
    ``signup_date`` instead of parsing the sign-up text; ``carry`` names extra
    input columns passed through unchanged after the cleaned ones.  With
    ``strict=True`` an unreadable amount or an impossible date of a known
    layout fails the job instead of becoming NULL.
    """
    signup = parse_date_by_shape("order_date" if signup_from == "order_date" else "signup_date", strict)
    return raw.select(
        "order_id",
        "customer_id",
        trim_spaces("customer_name").alias("customer_name"),
        fill_missing("email", MISSING).alias("email"),
        parse_date_by_shape("order_date", strict).alias("order_date"),
        category_clean().alias("product_category"),
        amount_clean(strict=strict).alias("order_amount"),
        fill_missing(payment_clean(), MISSING).alias("payment_method"),
        country_clean().alias("country"),
        state_clean().alias("state"),
        signup.alias("signup_date"),
        "ingested_at",
        *carry,
    )


def order_cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs before and after cleaning, and values cleaning changed.

    One aggregate over raw and cleaned columns side by side, then an unpivot
    of that single row into one row per column.
    """
    pairs = raw.select(
        *[F.col(c).alias(f"__r_{c}") for c in AUDITED_COLUMNS],
        *[e.cast("string").alias(f"__c_{c}") for c, e in _clean_exprs().items()],
    )
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in AUDITED_COLUMNS:
        r, k = F.col(f"__r_{c}"), F.col(f"__c_{c}")
        aggs += [
            F.count(F.when(r.isNull(), 1)).alias(f"{c}__nb"),
            F.count(F.when(k.isNull(), 1)).alias(f"{c}__na"),
            F.count(F.when(~r.eqNullSafe(k), 1)).alias(f"{c}__ch"),
        ]
    wide = pairs.agg(*aggs)
    stacked = ", ".join(
        f"'{c}', __rows, `{c}__nb`, `{c}__na`, `{c}__ch`" for c in AUDITED_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(AUDITED_COLUMNS)}, {stacked}) AS (column_name, rows, null_before, null_after, changed)"
    )


def _clean_exprs() -> dict[str, Column]:
    return {
        "customer_id": F.col("customer_id"),
        "customer_name": trim_spaces("customer_name"),
        "email": fill_missing("email", MISSING),
        "order_date": parse_date_by_shape("order_date"),
        "product_category": category_clean(),
        "order_amount": amount_clean(),
        "payment_method": fill_missing(payment_clean(), MISSING),
        "country": country_clean(),
        "state": state_clean(),
        "signup_date": parse_date_by_shape("signup_date"),
    }


# ---------------------------------------------------------------- storage steps


def stage_copy(raw: DataFrame, path: str) -> DataFrame:
    """Write a working copy of ``raw`` to ``path`` (replacing any previous copy) and read it back."""
    raw.write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.schema(raw.schema).parquet(path)


def csv_round_trip(raw: DataFrame, path: str) -> DataFrame:
    """Export ``raw`` as headed CSV and load it back with the declared schema."""
    write_csv(raw, path)
    return read_csv(raw.sparkSession, path, RAW_ORDERS)


def publish_clean_orders(raw: DataFrame, out_dir: str, signup_from: str = "signup_date") -> DataFrame:
    """Write the cleaned table and a headed CSV export of it; return the table as written."""
    spark = raw.sparkSession
    table = f"{out_dir}/clean_orders"
    clean_orders(raw, signup_from).write.mode("overwrite").parquet(table)
    written = spark.read.schema(CLEAN_ORDERS).parquet(table)
    write_csv(written, f"{out_dir}/clean_orders_csv")
    return written


# ---------------------------------------------------------------- jobs over a table folder


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "raw_orders")


def run_orders_overview(spark: SparkSession, root: str) -> DataFrame:
    return orders_overview(_raw(spark, root))


def run_stage_copy_orders(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return stage_copy(_raw(spark, root), path or f"{run_dir(spark, 'stage_copy_orders')}/raw_orders_stage")


def run_standardize_order_text(spark: SparkSession, root: str) -> DataFrame:
    return standardize_text(_raw(spark, root))


def run_normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    return normalize_categories(_raw(spark, root))


def run_null_nan_amounts(spark: SparkSession, root: str) -> DataFrame:
    return null_nan_amounts(_raw(spark, root))


def run_parse_order_amounts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parsed amounts; the rows whose amount text is unreadable are written as a report."""
    raw = _raw(spark, root)
    unreadable_amounts(raw).write.mode("overwrite").parquet(
        f"{out_dir or run_dir(spark, 'parse_order_amounts')}/unreadable_amounts"
    )
    return parse_order_amounts(raw)


def run_null_invalid_dates(spark: SparkSession, root: str) -> DataFrame:
    return null_invalid_dates(_raw(spark, root))


def run_order_date_texts(spark: SparkSession, root: str) -> DataFrame:
    return order_date_texts(_raw(spark, root))


def run_distinct_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return distinct_order_dates(_raw(spark, root))


def run_parse_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return parse_order_dates(_raw(spark, root))


def run_parse_signup_dates(spark: SparkSession, root: str) -> DataFrame:
    return parse_signup_dates(_raw(spark, root))


def run_fill_missing_contacts(spark: SparkSession, root: str) -> DataFrame:
    return fill_missing_contacts(_raw(spark, root))


def run_normalize_country(spark: SparkSession, root: str) -> DataFrame:
    return normalize_country(_raw(spark, root))


def run_normalize_state(spark: SparkSession, root: str) -> DataFrame:
    return normalize_state(_raw(spark, root))


def run_normalize_payment(spark: SparkSession, root: str) -> DataFrame:
    return normalize_payment(_raw(spark, root))


def run_order_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return order_cleaning_audit(_raw(spark, root))


def run_csv_round_trip_orders(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    return csv_round_trip(_raw(spark, root), path or f"{run_dir(spark, 'csv_round_trip_orders')}/raw_orders_csv")


def run_clean_customer_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return publish_clean_orders(_raw(spark, root), out_dir or run_dir(spark, "clean_customer_orders"))


def approx_amount_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of cleaned amounts per cleaned category.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates partially on every partition; its rank error is at most
    ``amounts / accuracy`` and each result is an amount that occurs.
    """
    amounts = raw.select(category_clean().alias("product_category"), amount_clean().alias("__amount"))
    q = F.percentile_approx("__amount", [0.5, 0.9], accuracy)
    return amounts.groupBy("product_category").agg(
        F.count("__amount").alias("amounts"), q.alias("__q")
    ).select(
        "product_category",
        "amounts",
        F.col("__q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("__q")[1].cast("decimal(18,2)").alias("p90"),
    )


def run_approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(_raw(spark, root))
