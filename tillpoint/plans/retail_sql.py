"""Reference SQL (DuckDB) for the retail reports, over the raw tables."""

from tillpoint.plans.sqlparts import PRODUCTS, money, round_half_away, rounded_mean

_P = PRODUCTS

PREVIEW_PRODUCTS_SQL = """
SELECT * FROM toy_products
ORDER BY product_id ASC NULLS LAST, product_name ASC NULLS LAST, product_category ASC NULLS LAST,
         product_cost ASC NULLS LAST, product_price ASC NULLS LAST
LIMIT 10
"""

PREVIEW_STORES_SQL = """
SELECT * FROM toy_stores
ORDER BY ALL ASC NULLS LAST
LIMIT 10
"""

PREVIEW_SALES_SQL = """
SELECT * FROM toy_sales
ORDER BY ALL ASC NULLS LAST
LIMIT 10
"""

PREVIEW_INVENTORY_SQL = """
SELECT * FROM toy_inventory
ORDER BY ALL ASC NULLS LAST
LIMIT 10
"""

TOTAL_REVENUE_SQL = f"""
SELECT CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
"""

TOTAL_PROFIT_SQL = f"""
SELECT CAST(SUM((p.product_price - p.product_cost) * s.units_sold) AS DECIMAL(19,2)) AS total_profit
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id
"""

TOTAL_UNITS_SOLD_SQL = "SELECT CAST(SUM(units_sold) AS BIGINT) AS total_units_sold FROM toy_sales"

TOTAL_STOCK_SQL = "SELECT CAST(SUM(stock_on_hand) AS BIGINT) AS stock FROM toy_inventory WHERE stock_on_hand IS NOT NULL"

TOTAL_INVENTORY_COST_SQL = f"""
SELECT CAST(SUM(p.product_cost * i.stock_on_hand) AS DECIMAL(19,2)) AS inventory_cost
FROM toy_inventory i JOIN {_P} p ON i.product_id = p.product_id
"""

RETAIL_KPI_SUMMARY_SQL = f"""
SELECT
  (SELECT CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2))
     FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id) AS total_revenue,
  (SELECT CAST(SUM((p.product_price - p.product_cost) * s.units_sold) AS DECIMAL(19,2))
     FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id) AS total_profit,
  (SELECT CAST(SUM(units_sold) AS BIGINT) FROM toy_sales) AS total_units_sold,
  (SELECT CAST(SUM(stock_on_hand) AS BIGINT) FROM toy_inventory) AS total_stock,
  (SELECT CAST(SUM(p.product_cost * i.stock_on_hand) AS DECIMAL(19,2))
     FROM toy_inventory i JOIN {_P} p ON i.product_id = p.product_id) AS inventory_cost
"""

PROFIT_BY_CATEGORY_SQL = f"""
WITH pairs AS (
  SELECT p.product_category, (p.product_price - p.product_cost) * s.units_sold AS profit
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id
)
SELECT product_category,
       {rounded_mean('profit', 2, dtype='DECIMAL(19,2)')} AS avg_profit,
       CAST(SUM(profit) AS DECIMAL(19,2)) AS store_profit
FROM pairs GROUP BY product_category
ORDER BY store_profit DESC NULLS FIRST, product_category ASC NULLS LAST
"""

STOCK_BY_PRODUCT_SQL = f"""
WITH pairs AS (
  SELECT p.product_name, i.stock_on_hand FROM toy_inventory i JOIN {_P} p ON i.product_id = p.product_id
)
SELECT product_name, stock FROM (
  SELECT product_name, CAST(SUM(stock_on_hand) AS BIGINT) AS stock FROM pairs GROUP BY product_name
  UNION ALL
  SELECT 'All_products', CAST(SUM(stock_on_hand) AS BIGINT) FROM pairs HAVING COUNT(*) > 0
) ORDER BY product_name ASC NULLS LAST
"""

TOP_STORE_CATEGORY_PROFIT_SQL = f"""
WITH g AS (
  SELECT st.store_name, p.product_category,
         CAST(SUM((p.product_price - p.product_cost) * s.units_sold) AS DECIMAL(19,2)) AS profit
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
  GROUP BY st.store_name, p.product_category
)
SELECT ltrim(replace(store_name, 'Kiddo Kingdom', ''), ' ') AS store_name, product_category, profit FROM g
ORDER BY profit DESC NULLS FIRST, 1 ASC NULLS LAST, product_category ASC NULLS LAST
LIMIT 10
"""

MONTHLY_UNITS_REPORT_SQL = """
SELECT CAST(year(date_of_transaction) AS INTEGER) AS year, CAST(month(date_of_transaction) AS INTEGER) AS month,
       CAST(SUM(units_sold) AS BIGINT) AS units,
       CASE WHEN SUM(units_sold) IS NOT NULL THEN format('{:,}', CAST(SUM(units_sold) AS BIGINT)) END AS units_text
FROM toy_sales GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

UNITS_BY_STORE_SQL = """
WITH t AS (SELECT store_id, CAST(SUM(units_sold) AS BIGINT) AS total_units FROM toy_sales GROUP BY store_id)
SELECT st.store_name, t.total_units FROM t JOIN toy_stores st ON t.store_id = st.store_id
ORDER BY total_units DESC NULLS FIRST, store_name ASC NULLS LAST
"""

STORE_UNIT_SHARE_SQL = f"""
WITH t AS (SELECT store_id, CAST(SUM(units_sold) AS BIGINT) AS total_units FROM toy_sales GROUP BY store_id),
r AS (SELECT st.store_name, t.total_units FROM t JOIN toy_stores st ON t.store_id = st.store_id),
tot AS (SELECT SUM(total_units) AS grand FROM r)
SELECT store_name, total_units,
       CAST({round_half_away('total_units * 100', 'grand')} AS VARCHAR) || '%' AS pct_of_total
FROM r, tot
ORDER BY total_units DESC NULLS FIRST, store_name ASC NULLS LAST
"""

REVENUE_BY_LOCATION_SQL = f"""
SELECT st.store_location, CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY st.store_location ORDER BY revenue DESC NULLS FIRST, store_location ASC NULLS LAST
"""

_MONEY_TEXT = "CASE WHEN r IS NOT NULL THEN (CASE WHEN r < 0 THEN '-' ELSE '' END) || '$' || format('{:,.2f}', abs(r)) END"

MONTHLY_REVENUE_REPORT_SQL = f"""
WITH m AS (
  SELECT CAST(year(s.date_of_transaction) AS INTEGER) AS year, CAST(month(s.date_of_transaction) AS INTEGER) AS month,
         CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS r
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
  GROUP BY 1, 2
)
SELECT year, month, r AS revenue, {_MONEY_TEXT} AS revenue_text FROM m ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT p.product_category, CAST(year(s.date_of_transaction) AS INTEGER) AS year, CAST(month(s.date_of_transaction) AS INTEGER) AS month,
       CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue, CAST(SUM(s.units_sold) AS BIGINT) AS units
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY 1, 2, 3
"""

TOP_STORE_PRODUCT_REVENUE_SQL = f"""
SELECT st.store_name, p.product_name, CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY st.store_name, p.product_name
ORDER BY revenue DESC NULLS FIRST, product_name ASC NULLS LAST, store_name ASC NULLS LAST LIMIT 5
"""

TOP_STORE_CATEGORY_REVENUE_SQL = f"""
SELECT st.store_name, p.product_category, CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY st.store_name, p.product_category
ORDER BY revenue DESC NULLS FIRST, product_category ASC NULLS LAST, store_name ASC NULLS LAST LIMIT 5
"""

TOP_INVENTORY_COST_SQL = f"""
SELECT p.product_name, CAST(SUM(p.product_cost * i.stock_on_hand) AS DECIMAL(19,2)) AS inventory_cost
FROM toy_inventory i JOIN {_P} p ON i.product_id = p.product_id JOIN toy_stores st ON i.store_id = st.store_id
GROUP BY p.product_name ORDER BY inventory_cost DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5
"""

STORE_INVENTORY_SHARE_SQL = f"""
WITH detail AS (
  SELECT i.store_id, p.product_name, p.product_cost * i.stock_on_hand AS c
  FROM toy_inventory i JOIN {_P} p ON i.product_id = p.product_id
),
totals AS (SELECT store_id, SUM(c) AS t FROM detail GROUP BY store_id),
target AS (SELECT min(store_name) AS name FROM toy_stores WHERE store_id = 7),
kept AS (
  SELECT d.product_name, d.store_id, d.c FROM detail d JOIN toy_stores st ON d.store_id = st.store_id
  WHERE st.store_name = (SELECT name FROM target)
)
-- every kept row belongs to the one store carrying the target name, so the
-- summed shares are 100 * (sum of costs) / (that store's total), computed exactly
SELECT k.product_name, CAST(SUM(k.c) AS DECIMAL(19,2)) AS inventory_cost,
       CAST({round_half_away('SUM(k.c) * 10000', 'MAX(t.t) * 100')} AS VARCHAR) || '%' AS pct_of_store_cost
FROM kept k JOIN totals t ON k.store_id = t.store_id
GROUP BY k.product_name
ORDER BY inventory_cost DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5
"""

TOP_PRODUCTS_BY_PROFIT_SQL = f"""
SELECT p.product_name, CAST(SUM((p.product_price - p.product_cost) * s.units_sold) AS DECIMAL(19,2)) AS total_profit
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY p.product_name ORDER BY total_profit DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT p.product_name, CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue
FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
GROUP BY p.product_name ORDER BY revenue DESC NULLS FIRST, product_name ASC NULLS LAST LIMIT 5
"""

STORE_SCORECARD_SQL = f"""
WITH known AS (
  SELECT store_id, min(struct_pack(a := store_name IS NULL, n := store_name, b := store_location IS NULL, l := store_location)) AS s FROM toy_stores
  WHERE store_id IS NOT NULL GROUP BY store_id
),
sp AS (
  SELECT s.store_id, CAST(SUM(p.product_price * s.units_sold) AS DECIMAL(19,2)) AS revenue,
         CAST(SUM((p.product_price - p.product_cost) * s.units_sold) AS DECIMAL(19,2)) AS profit
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id GROUP BY s.store_id
),
su AS (SELECT store_id, CAST(SUM(units_sold) AS BIGINT) AS units FROM toy_sales GROUP BY store_id),
inv AS (
  SELECT i.store_id, CAST(SUM(p.product_cost * i.stock_on_hand) AS DECIMAL(19,2)) AS stock_value
  FROM toy_inventory i JOIN {_P} p ON i.product_id = p.product_id GROUP BY i.store_id
)
SELECT k.store_id, k.s.n AS store_name, k.s.l AS store_location, sp.revenue, sp.profit, su.units, inv.stock_value
FROM known k LEFT JOIN sp ON k.store_id = sp.store_id LEFT JOIN su ON k.store_id = su.store_id
LEFT JOIN inv ON k.store_id = inv.store_id
"""

LATE_SALES_REPORT_SQL = """
WITH d AS (
  SELECT date_of_transaction, units_sold,
         CAST(floor(epoch_us(loaded_at - CAST(date_of_transaction AS TIMESTAMP)) / 3600000000.0) AS BIGINT) AS delay
  FROM toy_sales
)
SELECT CAST(year(date_of_transaction) AS INTEGER) AS year, CAST(month(date_of_transaction) AS INTEGER) AS month,
       COUNT(*) AS sale_rows, COUNT(CASE WHEN delay > 168 THEN 1 END) AS late_rows,
       MAX(delay) AS max_delay_hours, CAST(SUM(CASE WHEN delay > 168 THEN units_sold END) AS BIGINT) AS late_units
FROM d GROUP BY 1, 2
"""

APPROX_TOP_SELLING_PRODUCTS_SQL = """
WITH p AS (SELECT product_id, CAST(SUM(units_sold) AS BIGINT) AS approx_units FROM toy_sales GROUP BY product_id)
SELECT product_id, approx_units FROM p WHERE approx_units > (SELECT SUM(approx_units) FROM p) * 0.01
"""

STORE_MONTHLY_REVENUE_SHARE_SQL = f"""
WITH per AS (
  SELECT s.store_id, CAST(year(s.date_of_transaction) AS INTEGER) AS year, CAST(month(s.date_of_transaction) AS INTEGER) AS month,
         SUM(p.product_price * s.units_sold) AS r
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
  GROUP BY 1, 2, 3
),
tot AS (SELECT *, SUM(r) OVER (PARTITION BY year, month) AS t FROM per),
names AS (
  SELECT store_id, min(struct_pack(a := store_name IS NULL, n := store_name)).n AS store_name
  FROM toy_stores WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT tot.store_id, names.store_name, year, month, CAST(r AS DECIMAL(19,2)) AS revenue,
       {round_half_away('r * 10000', 't * 100')} AS pct_of_month
FROM tot JOIN names ON tot.store_id = names.store_id
"""

STOCK_COVER_DAYS_SQL = f"""
WITH latest AS (SELECT MAX(date_of_transaction) AS d FROM toy_sales),
sold AS (
  SELECT store_id, product_id, CAST(SUM(units_sold) AS BIGINT) AS units_recent FROM toy_sales, latest
  WHERE date_of_transaction > latest.d - INTERVAL 28 DAY GROUP BY 1, 2
),
stock AS (SELECT store_id, product_id, CAST(SUM(stock_on_hand) AS BIGINT) AS stock FROM toy_inventory GROUP BY 1, 2)
SELECT s.store_id, s.product_id, s.stock, COALESCE(u.units_recent, 0) AS units_recent,
       CASE WHEN u.units_recent > 0 THEN {round_half_away('s.stock * 28 * 10', 'u.units_recent * 10', 1, 'DECIMAL(38,1)')} END AS cover_days
FROM stock s LEFT JOIN sold u ON s.store_id IS NOT DISTINCT FROM u.store_id AND s.product_id IS NOT DISTINCT FROM u.product_id
"""

WEEKDAY_REVENUE_BY_LOCATION_SQL = f"""
WITH per AS (
  SELECT st.store_location, CAST(isodow(s.date_of_transaction) AS INTEGER) AS weekday,
         SUM(p.product_price * s.units_sold) AS r, CAST(SUM(s.units_sold) AS BIGINT) AS units
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
  GROUP BY 1, 2
),
tot AS (SELECT *, SUM(r) OVER (PARTITION BY store_location) AS t FROM per)
SELECT store_location, weekday,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday] AS weekday_name,
       units, CAST(r AS DECIMAL(19,2)) AS revenue, {round_half_away('r * 10000', 't * 100')} AS pct_of_location
FROM tot
ORDER BY store_location ASC NULLS LAST, weekday ASC NULLS LAST
"""

SELL_THROUGH_BY_CATEGORY_SQL = f"""
WITH labels AS (
  SELECT product_id, MIN(trim(product_category)) OVER (PARTITION BY lower(trim(product_category))) AS product_category
  FROM toy_products
),
sold AS (SELECT product_id, SUM(units_sold) AS u FROM toy_sales GROUP BY 1),
stock AS (SELECT product_id, SUM(stock_on_hand) AS k FROM toy_inventory GROUP BY 1),
per AS (
  SELECT COALESCE(sold.product_id, stock.product_id) AS product_id, sold.u, stock.k
  FROM sold FULL JOIN stock ON sold.product_id = stock.product_id
),
cat AS (
  SELECT l.product_category, CAST(COALESCE(SUM(per.u), 0) AS BIGINT) AS units_sold,
         CAST(COALESCE(SUM(per.k), 0) AS BIGINT) AS stock
  FROM per JOIN labels l ON per.product_id = l.product_id
  GROUP BY 1
)
SELECT product_category, units_sold, stock,
       {round_half_away('units_sold * 100', 'units_sold + stock')} AS sell_through_pct
FROM cat
ORDER BY sell_through_pct DESC NULLS FIRST, product_category ASC NULLS LAST
"""

REVENUE_BY_STORE_AGE_SQL = f"""
WITH a AS (
  SELECT s.store_id, s.units_sold, p.product_price,
         CAST(year(s.date_of_transaction) - year(st.store_open_date)
              - CASE WHEN month(s.date_of_transaction) * 100 + day(s.date_of_transaction)
                          < month(st.store_open_date) * 100 + day(st.store_open_date) THEN 1 ELSE 0 END AS INTEGER) AS years_open
  FROM toy_sales s JOIN {_P} p ON s.product_id = p.product_id JOIN toy_stores st ON s.store_id = st.store_id
),
g AS (
  SELECT years_open, COUNT(DISTINCT store_id) AS stores, CAST(SUM(units_sold) AS BIGINT) AS units,
         SUM(product_price * units_sold) AS r
  FROM a GROUP BY 1
)
SELECT years_open, stores, units, CAST(r AS DECIMAL(19,2)) AS revenue,
       {round_half_away('r * 100', 'stores * 100')} AS revenue_per_store
FROM g
ORDER BY years_open ASC NULLS LAST
"""
