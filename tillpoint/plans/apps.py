"""App-store catalogue analysis over ``app_listings``.

Means are exact (sum over count of decimals) and rounded once, half away from
zero, to two places.  ``genres`` is always grouped as one whole string, never
split at ';'.  Every report is a scan plus one partially aggregated shuffle;
rankings keep only the top rows per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillpoint.functions import round_half_away, rounded_mean
from tillpoint.operators import top_k, top_per_group
from tillpoint.schemas import APP_LISTINGS
from tillpoint.session import run_dir
from tillpoint.sources import read_raw

NAME_LIMIT = 255
"""Longest allowed app name, in Unicode code points."""

# English month names as the catalogue stores them, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_first()


def _missing() -> Column:
    return F.col("app_name").isNull() | F.col("rating").isNull() | F.col("genres").isNull()


def app_overview(apps: DataFrame) -> DataFrame:
    """The whole catalogue, unchanged."""
    return apps.select("*")


def app_names(apps: DataFrame) -> DataFrame:
    """Every app name as stored, duplicates kept."""
    return apps.select("app_name")


def app_count(apps: DataFrame) -> DataFrame:
    """Number of distinct non-NULL app ids."""
    return apps.agg(F.count_distinct("app_id").alias("unique_app_id"))


def missing_value_count(apps: DataFrame) -> DataFrame:
    """Rows missing a name, a rating or a genre (a row counts once)."""
    return apps.agg(F.count(F.when(_missing(), F.lit(1))).alias("missing_values"))


def category_averages(apps: DataFrame, n: int = 15) -> DataFrame:
    """Mean installs, price and rating for the first ``n`` categories by name."""
    out = apps.groupBy("category").agg(
        rounded_mean("installs", 0).alias("avg_installs"),
        rounded_mean("price", 2).alias("avg_price"),
        rounded_mean("rating", 2).alias("avg_rating"),
    )
    return top_k(out, [_asc("category")], n)


def apps_per_category(apps: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` categories with the most listings."""
    out = apps.groupBy("category").agg(F.count(F.lit(1)).alias("number_of_apps_per_category"))
    return top_k(out, [F.col("number_of_apps_per_category").desc(), _asc("category")], n)


def apps_per_genre(apps: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` genre strings with the most listings."""
    out = apps.groupBy("genres").agg(F.count(F.lit(1)).alias("number_of_apps_per_genre"))
    return top_k(out, [F.col("number_of_apps_per_genre").desc(), _asc("genres")], n)


def apps_per_single_genre(apps: DataFrame) -> DataFrame:
    """Listings, distinct apps, installs and mean rating per single genre name.

    A genres value may join two names with ``;``; each name counts on its
    own, trimmed, and empty names are skipped.  Splitting is a generator on
    each row (at most a few names), so the scan stays one pass and the
    grouping aggregates partially before its shuffle.
    """
    names = apps.select(
        "app_id", "installs", "rating", F.explode(F.split(F.col("genres"), ";")).alias("__genre")
    ).withColumn("genre", F.trim(F.col("__genre")))
    out = names.filter(F.col("genre") != "").groupBy("genre").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("app_id").alias("apps"),
        F.sum("installs").cast("bigint").alias("total_installs"),
        rounded_mean("rating", 2).alias("average_rating"),
    )
    return out.orderBy(F.col("listings").desc(), _asc("genre"))


PRICE_BAND_FLOORS = ["0.00", "0.01", "1.00", "5.00", "10.00"]
"""Lower bounds of the price bands in dollars: free, under $1, $1-5, $5-10, $10 and up."""


def price_band_ratings(apps: DataFrame) -> DataFrame:
    """Listings, distinct apps, installs and mean rating per price band, cheapest first.

    A band holds prices from ``price_from`` up to, not including,
    ``price_to`` (NULL for the top band); unknown or negative prices form one
    band with NULL bounds.  One grouped pass with partial aggregation.
    """
    floors = [F.lit(v).cast("decimal(18,2)") for v in PRICE_BAND_FLOORS]
    ceilings = [*floors[1:], F.lit(None).cast("decimal(18,2)")]
    price = F.col("price")
    band = None
    # Highest floor first, so each price takes the band of the largest floor it reaches.
    for low, high in reversed(list(zip(floors, ceilings))):
        bounds = F.struct(low.alias("price_from"), high.alias("price_to"))
        band = F.when(price >= low, bounds) if band is None else band.when(price >= low, bounds)
    out = apps.groupBy(band.alias("__band")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("app_id").alias("apps"),
        F.sum("installs").cast("bigint").alias("total_installs"),
        rounded_mean("rating", 2).alias("average_rating"),
    )
    return out.select(
        F.col("__band.price_from").alias("price_from"),
        F.col("__band.price_to").alias("price_to"),
        "listings", "apps", "total_installs", "average_rating",
    ).orderBy(_asc("price_from"))


def rating_summary(apps: DataFrame) -> DataFrame:
    """Lowest, highest and mean rating."""
    return apps.agg(
        F.min("rating").alias("minimum_rating"),
        F.max("rating").alias("maximum_rating"),
        rounded_mean("rating", 2).alias("average_rating"),
    )


def rating_per_install(apps: DataFrame) -> DataFrame:
    """Mean of the exact per-row ratio rating / installs for each app name, highest first.

    Rows with a NULL rating or installs, or no installs, have no ratio and drop
    out of the mean instead of failing.
    """
    ratio = F.try_divide(F.col("rating").cast("decimal(4,2)"), F.col("installs").cast("decimal(20,0)"))
    out = apps.groupBy("app_name").agg(
        F.try_divide(F.sum(ratio), F.count(ratio)).cast("double").alias("average_rating_per_install")
    )
    return out.orderBy(_desc("average_rating_per_install"), _asc("app_name"))


def conversion_rate(apps: DataFrame) -> DataFrame:
    """Installs per review for every listing, truncated to a whole number; 0 without reviews."""
    q = F.call_function("div", F.col("installs"), F.nullif(F.col("reviews"), F.lit(0)))
    return apps.select("app_name", F.coalesce(q, F.lit(0)).cast("bigint").alias("conversion_rate"))


def paid_vs_free_rating(apps: DataFrame) -> DataFrame:
    """Mean rating of paid (price above 0) against free apps; the stored app_type is ignored."""
    kind = F.when(F.col("price") > 0, F.lit("PAID")).otherwise(F.lit("FREE")).alias("app_type")
    return apps.groupBy(kind).agg(rounded_mean("rating", 2).alias("average_rating"))


def _downloads_and_rating(apps: DataFrame, key: str) -> DataFrame:
    return apps.groupBy(key).agg(
        F.sum("installs").cast("bigint").alias("total_downloads"),
        rounded_mean("rating", 2).alias("average_rating"),
    )


def top_categories(apps: DataFrame, n: int = 10) -> DataFrame:
    """Categories with the most downloads, then the highest rounded mean rating."""
    out = _downloads_and_rating(apps, "category")
    return top_k(out, [_desc("total_downloads"), _desc("average_rating"), _asc("category")], n)


def bottom_categories(apps: DataFrame, n: int = 10) -> DataFrame:
    """Categories with the lowest rounded mean rating, then the fewest downloads."""
    out = _downloads_and_rating(apps, "category")
    return top_k(out, [_asc("average_rating"), _asc("total_downloads"), _asc("category")], n)


def low_rated_genres(apps: DataFrame, n: int = 10) -> DataFrame:
    """Genre strings with the lowest rounded mean rating, then the fewest downloads."""
    out = _downloads_and_rating(apps, "genres")
    return top_k(out, [_asc("average_rating"), _asc("total_downloads"), _asc("genres")], n)


def with_rating_count(apps: DataFrame) -> DataFrame:
    """Every listing plus the catalogue-wide number of rated listings."""
    rated = apps.agg(F.count("rating")).scalar()
    return apps.withColumn("rating_count", rated.cast("bigint"))


def top_rated_per_genre(apps: DataFrame, tie_break: str | None = None) -> DataFrame:
    """Every rated listing tied for the best rating of its genre string (NULL genre is a group).

    With ``tie_break`` (for example ``"reviews"``), only the tied listings with
    the highest value of that column are kept.
    """
    cols = ["genres", "app_name", "rating"] + ([tie_break] if tie_break else [])
    best = top_per_group(apps.select(*cols), ["genres"], "rating")
    if tie_break:
        best = top_per_group(best, ["genres"], tie_break)
    return best.select("genres", "app_name", "rating")


def app_name_length_violations(apps: DataFrame, limit: int = NAME_LIMIT) -> DataFrame:
    """Listings whose name is longer than ``limit`` code points (spaces count)."""
    length = F.char_length("app_name")
    return apps.filter(length > limit).select("app_id", "app_name", length.cast("int").alias("name_length"))


def catalogue_category_report(apps: DataFrame) -> DataFrame:
    """One row per category: listings, distinct apps, downloads, mean rating, paid apps, missing values."""
    return apps.groupBy("category").agg(
        F.count(F.lit(1)).alias("apps"),
        F.count_distinct("app_id").alias("distinct_apps"),
        F.sum("installs").cast("bigint").alias("total_downloads"),
        rounded_mean("rating", 2).alias("average_rating"),
        F.count(F.when(F.col("price") > 0, F.lit(1))).alias("paid_apps"),
        F.count(F.when(_missing(), F.lit(1))).alias("missing_values"),
    )


def split_by_name_limit(apps: DataFrame, limit: int = NAME_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): names NULL or within ``limit`` versus longer names."""
    over = F.coalesce(F.char_length("app_name") > limit, F.lit(False))
    return apps.filter(~over), apps.filter(over)


def ingest_app_listings(apps: DataFrame, out_dir: str, limit: int = NAME_LIMIT) -> DataFrame:
    """Load the catalogue with the name limit enforced; over-long rows go to a quarantine table.

    Each table is written by a scan of its own, and the
    accepted catalogue is returned as read back from storage.
    """
    spark = apps.sparkSession
    accepted, quarantined = split_by_name_limit(apps, limit)
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/app_listings_quarantine")
    accepted.write.mode("overwrite").parquet(f"{out_dir}/app_listings")
    return spark.read.schema(apps.schema).parquet(f"{out_dir}/app_listings")


# ---------------------------------------------------------------- jobs over a table folder


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "app_listings")


def run_app_overview(spark: SparkSession, root: str) -> DataFrame:
    return app_overview(_apps(spark, root))


def run_app_names(spark: SparkSession, root: str) -> DataFrame:
    return app_names(_apps(spark, root))


def run_app_count(spark: SparkSession, root: str) -> DataFrame:
    return app_count(_apps(spark, root))


def run_missing_value_count(spark: SparkSession, root: str) -> DataFrame:
    return missing_value_count(_apps(spark, root))


def run_category_averages(spark: SparkSession, root: str) -> DataFrame:
    return category_averages(_apps(spark, root))


def run_apps_per_category(spark: SparkSession, root: str) -> DataFrame:
    return apps_per_category(_apps(spark, root))


def run_apps_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return apps_per_genre(_apps(spark, root))


def run_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return rating_summary(_apps(spark, root))


def update_month_number(c: Column | str) -> Column:
    """Month number 1-12 of an English month name (spaces and case ignored); NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = [x for i, name in enumerate(MONTH_NAMES, 1) for x in (F.lit(name.lower()), F.lit(i))]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(c)))


def app_update_recency(apps: DataFrame) -> DataFrame:
    """Listings per category by the year and month of their last update, to find stale corners.

    ``update_year`` is read as an integer and ``update_month`` as a month
    name; unreadable values form their own NULL group.  Each row also gives
    its share of the category's listings.  Listings are counted per
    (category, year, month) first, so the category totals are a window over
    those few rows per category, never over the listings themselves.
    """
    counted = apps.groupBy(
        "category",
        F.expr("try_cast(trim(update_year) AS INT)").alias("update_year"),
        update_month_number("update_month").alias("update_month"),
    ).agg(F.count(F.lit(1)).alias("listings"), rounded_mean("rating", 2).alias("average_rating"))
    in_category = F.sum("listings").over(Window.partitionBy("category"))
    return counted.select(
        "category", "update_year", "update_month", "listings", "average_rating",
        round_half_away(F.col("listings") * F.lit(100), in_category, 2).alias("pct_of_category"),
    )


def run_rating_per_install(spark: SparkSession, root: str) -> DataFrame:
    return rating_per_install(_apps(spark, root))


def run_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return conversion_rate(_apps(spark, root))


def run_paid_vs_free_rating(spark: SparkSession, root: str) -> DataFrame:
    return paid_vs_free_rating(_apps(spark, root))


def run_top_categories(spark: SparkSession, root: str) -> DataFrame:
    return top_categories(_apps(spark, root))


def run_bottom_categories(spark: SparkSession, root: str) -> DataFrame:
    return bottom_categories(_apps(spark, root))


def run_low_rated_genres(spark: SparkSession, root: str) -> DataFrame:
    return low_rated_genres(_apps(spark, root))


def run_with_rating_count(spark: SparkSession, root: str) -> DataFrame:
    return with_rating_count(_apps(spark, root))


def run_top_rated_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_per_genre(_apps(spark, root))


def run_app_name_length_violations(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Set listings with over-long names aside, whole, in a quarantine table, and list them."""
    quarantine = quarantine or f"{run_dir(spark, 'app_name_length_violations')}/quarantine"
    split_by_name_limit(_apps(spark, root))[1].write.parquet(quarantine)
    return app_name_length_violations(spark.read.schema(APP_LISTINGS).parquet(quarantine))


def run_catalogue_category_report(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_category_report(_apps(spark, root))


def run_ingest_app_listings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return ingest_app_listings(_apps(spark, root), out_dir or run_dir(spark, "ingest_app_listings"))


def run_app_update_recency(spark: SparkSession, root: str) -> DataFrame:
    return app_update_recency(_apps(spark, root))


def run_apps_per_single_genre(spark: SparkSession, root: str) -> DataFrame:
    return apps_per_single_genre(_apps(spark, root))


def run_price_band_ratings(spark: SparkSession, root: str) -> DataFrame:
    return price_band_ratings(_apps(spark, root))
