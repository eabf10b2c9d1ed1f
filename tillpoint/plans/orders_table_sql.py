"""Reference SQL (DuckDB) for the merged orders table: the latest row per order id, cleaned."""

from tillpoint.plans.cleaning_sql import CLEANED_COLUMNS
from tillpoint.plans.sqlparts import round_half_away, rounded_mean

UPSERT_CLEAN_ORDERS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC NULLS LAST,
      customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, email DESC NULLS LAST, order_date DESC NULLS LAST,
      product_category DESC NULLS LAST, order_amount DESC NULLS LAST, payment_method DESC NULLS LAST,
      country DESC NULLS LAST, state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL
)
SELECT order_id, {CLEANED_COLUMNS}, ingested_at FROM ranked WHERE rn = 1
"""

ORDER_CORRECTIONS_REPORT_SQL = f"""
WITH per AS (
  SELECT order_id, MIN(ingested_at) AS f, MAX(ingested_at) AS l, COUNT(DISTINCT ingested_at) AS n
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
),
m AS (
  SELECT CAST(year(f) AS INTEGER) AS year, CAST(month(f) AS INTEGER) AS month, COUNT(*) AS orders,
         COUNT(*) FILTER (WHERE n > 1) AS corrected_orders,
         SUM(CASE WHEN n > 1 THEN epoch_us(l) - epoch_us(f) END) AS d,
         CAST(MAX(CASE WHEN n > 1 THEN (epoch_us(l) - epoch_us(f)) // 86400000000 END) AS INTEGER) AS max_correction_days
  FROM per GROUP BY 1, 2
)
SELECT year, month, orders, corrected_orders,
       {round_half_away('corrected_orders * 100', 'orders')} AS pct_corrected,
       {round_half_away('d', 'corrected_orders * 3600000000')} AS avg_correction_hours,
       max_correction_days
FROM m
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
"""

ORDER_VALUE_REPORT_SQL = f"""
WITH latest AS ({UPSERT_CLEAN_ORDERS_SQL})
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, product_category,
       COUNT(*) AS orders, COUNT(order_amount) AS valued_orders, CAST(SUM(order_amount) AS DECIMAL(19,2)) AS order_value,
       {rounded_mean('order_amount', 2, dtype='DECIMAL(19,2)')} AS mean_value
FROM latest GROUP BY ALL
"""
