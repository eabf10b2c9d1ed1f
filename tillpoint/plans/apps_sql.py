"""Reference SQL (DuckDB) for the app catalogue reports."""

from tillpoint.plans.apps import MONTH_NAMES
from tillpoint.plans.sqlparts import round_half_away, rounded_mean

_COLS = (
    "app_id, app_name, category, rating, reviews, installs, app_type, price, content_rating, genres, "
    "app_size_kb, update_month, update_year"
)

APP_OVERVIEW_SQL = f"SELECT {_COLS} FROM app_listings"

APP_NAMES_SQL = "SELECT app_name FROM app_listings"

APP_COUNT_SQL = "SELECT COUNT(DISTINCT app_id) AS unique_app_id FROM app_listings"

MISSING_VALUE_COUNT_SQL = """
SELECT COUNT(*) AS missing_values FROM app_listings WHERE app_name IS NULL OR rating IS NULL OR genres IS NULL
"""

CATEGORY_AVERAGES_SQL = f"""
SELECT category, {rounded_mean('installs', 0)} AS avg_installs, {rounded_mean('price', 2)} AS avg_price,
       {rounded_mean('rating', 2)} AS avg_rating
FROM app_listings GROUP BY category ORDER BY category ASC NULLS LAST LIMIT 15
"""

APPS_PER_CATEGORY_SQL = """
SELECT category, COUNT(*) AS number_of_apps_per_category FROM app_listings GROUP BY category
ORDER BY number_of_apps_per_category DESC, category ASC NULLS LAST LIMIT 15
"""

APPS_PER_GENRE_SQL = """
SELECT genres, COUNT(*) AS number_of_apps_per_genre FROM app_listings GROUP BY genres
ORDER BY number_of_apps_per_genre DESC, genres ASC NULLS LAST LIMIT 15
"""

RATING_SUMMARY_SQL = f"""
SELECT MIN(rating) AS minimum_rating, MAX(rating) AS maximum_rating, {rounded_mean('rating', 2)} AS average_rating
FROM app_listings
"""

RATING_PER_INSTALL_SQL = """
SELECT app_name, AVG(CASE WHEN installs <> 0 THEN CAST(rating AS DOUBLE) / installs END) AS average_rating_per_install
FROM app_listings GROUP BY app_name
ORDER BY average_rating_per_install DESC NULLS FIRST, app_name ASC NULLS LAST
"""

CONVERSION_RATE_SQL = """
SELECT app_name, CAST(COALESCE(installs // NULLIF(reviews, 0), 0) AS BIGINT) AS conversion_rate FROM app_listings
"""

PAID_VS_FREE_RATING_SQL = f"""
SELECT CASE WHEN price > 0 THEN 'PAID' ELSE 'FREE' END AS app_type, {rounded_mean('rating', 2)} AS average_rating
FROM app_listings GROUP BY 1
"""

_DR = f"CAST(SUM(installs) AS BIGINT) AS total_downloads, {rounded_mean('rating', 2)} AS average_rating"

TOP_CATEGORIES_SQL = f"""
SELECT category, {_DR} FROM app_listings GROUP BY category
ORDER BY total_downloads DESC NULLS FIRST, average_rating DESC NULLS FIRST, category ASC NULLS LAST LIMIT 10
"""

BOTTOM_CATEGORIES_SQL = f"""
SELECT category, {_DR} FROM app_listings GROUP BY category
ORDER BY average_rating ASC NULLS LAST, total_downloads ASC NULLS LAST, category ASC NULLS LAST LIMIT 10
"""

LOW_RATED_GENRES_SQL = f"""
SELECT genres, {_DR} FROM app_listings GROUP BY genres
ORDER BY average_rating ASC NULLS LAST, total_downloads ASC NULLS LAST, genres ASC NULLS LAST LIMIT 10
"""

WITH_RATING_COUNT_SQL = f"""
SELECT {_COLS}, (SELECT COUNT(rating) FROM app_listings) AS rating_count FROM app_listings
"""

TOP_RATED_PER_GENRE_SQL = """
SELECT a.genres, a.app_name, a.rating FROM app_listings a
JOIN (SELECT genres, MAX(rating) AS best FROM app_listings WHERE rating IS NOT NULL GROUP BY genres) b
  ON a.genres IS NOT DISTINCT FROM b.genres AND a.rating = b.best
"""

APP_NAME_LENGTH_VIOLATIONS_SQL = """
SELECT app_id, app_name, CAST(length(app_name) AS INTEGER) AS name_length FROM app_listings WHERE length(app_name) > 255
"""

CATALOGUE_CATEGORY_REPORT_SQL = f"""
SELECT category, COUNT(*) AS apps, COUNT(DISTINCT app_id) AS distinct_apps,
       CAST(SUM(installs) AS BIGINT) AS total_downloads, {rounded_mean('rating', 2)} AS average_rating,
       COUNT(CASE WHEN price > 0 THEN 1 END) AS paid_apps,
       COUNT(CASE WHEN app_name IS NULL OR rating IS NULL OR genres IS NULL THEN 1 END) AS missing_values
FROM app_listings GROUP BY category
"""

INGEST_APP_LISTINGS_SQL = f"""
SELECT {_COLS} FROM app_listings WHERE app_name IS NULL OR length(app_name) <= 255
"""

_MONTH = "CASE lower(trim(update_month)) " + " ".join(
    f"WHEN '{name.lower()}' THEN {i}" for i, name in enumerate(MONTH_NAMES, 1)
) + " END"

APP_UPDATE_RECENCY_SQL = f"""
WITH counted AS (
  SELECT category, TRY_CAST(trim(update_year) AS INTEGER) AS update_year, {_MONTH} AS update_month,
         COUNT(*) AS listings, {rounded_mean('rating', 2)} AS average_rating
  FROM app_listings GROUP BY ALL
)
SELECT category, update_year, update_month, listings, average_rating,
       {round_half_away('listings * 100', 'SUM(listings) OVER (PARTITION BY category)')} AS pct_of_category
FROM counted
"""

APPS_PER_SINGLE_GENRE_SQL = f"""
WITH g AS (
  SELECT app_id, installs, rating, trim(unnest(string_split(genres, ';'))) AS genre FROM app_listings
)
SELECT genre, COUNT(*) AS listings, COUNT(DISTINCT app_id) AS apps, CAST(SUM(installs) AS BIGINT) AS total_installs,
       {rounded_mean('rating', 2)} AS average_rating
FROM g WHERE genre <> '' GROUP BY genre
ORDER BY listings DESC, genre ASC NULLS LAST
"""

PRICE_BAND_RATINGS_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN price >= 10 THEN 10.00 WHEN price >= 5 THEN 5.00 WHEN price >= 1 THEN 1.00
                 WHEN price >= 0.01 THEN 0.01 WHEN price >= 0 THEN 0.00 END AS f
  FROM app_listings
)
SELECT CAST(f AS DECIMAL(18,2)) AS price_from,
       CAST(CASE f WHEN 0.00 THEN 0.01 WHEN 0.01 THEN 1.00 WHEN 1.00 THEN 5.00 WHEN 5.00 THEN 10.00 END AS DECIMAL(18,2)) AS price_to,
       COUNT(*) AS listings, COUNT(DISTINCT app_id) AS apps, CAST(SUM(installs) AS BIGINT) AS total_installs,
       {rounded_mean('rating', 2)} AS average_rating
FROM b GROUP BY f
ORDER BY price_from ASC NULLS LAST
"""
