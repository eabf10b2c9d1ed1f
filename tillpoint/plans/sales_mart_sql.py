"""Reference SQL (DuckDB) for the wide sales table."""

from tillpoint.plans.sqlparts import PRODUCTS

SALES_MART_SQL = f"""
SELECT s.sale_id, s.date_of_transaction, s.store_id, t.store_name, t.store_city, t.store_location, s.product_id,
       p.product_name, p.product_category, s.units_sold,
       CAST(p.product_price * s.units_sold AS DECIMAL(19,2)) AS revenue,
       CAST((p.product_price - p.product_cost) * s.units_sold AS DECIMAL(19,2)) AS profit
FROM toy_sales s JOIN {PRODUCTS} p ON s.product_id = p.product_id JOIN toy_stores t ON s.store_id = t.store_id
"""
