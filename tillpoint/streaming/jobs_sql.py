"""Reference SQL (DuckDB) for the streaming jobs' final results."""

from tillpoint.plans.cleaning_sql import CLEAN_CUSTOMER_ORDERS_SQL as _CLEAN_ORDERS
from tillpoint.plans.sqlparts import PRODUCTS

STREAM_CLEAN_ORDERS_SQL = _CLEAN_ORDERS

STREAM_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(s.date_of_transaction) AS INTEGER) AS year, CAST(month(s.date_of_transaction) AS INTEGER) AS month,
       CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue
FROM toy_sales s JOIN {PRODUCTS} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY 1, 2
"""

STREAM_DAILY_STORE_UNITS_SQL = """
SELECT store_id, date_of_transaction, CAST(SUM(units_sold) AS BIGINT) AS units, COUNT(*) AS sale_rows
FROM toy_sales
WHERE NOT coalesce(loaded_at > CAST(date_of_transaction AS TIMESTAMP) + INTERVAL 168 HOUR, false)
GROUP BY 1, 2
"""

STREAM_SPEND_BY_MALL_SQL = """
SELECT shopping_mall, CAST(year(invoice_date) AS INTEGER) AS year, CAST(SUM(quantity) AS BIGINT) AS orders,
       CAST(SUM(price) AS DECIMAL(19,2)) AS revenue, COUNT(*) AS invoices
FROM mall_invoices GROUP BY 1, 2
"""
