"""Reference SQL (DuckDB) for the customer spend and RFM reports."""

from tillpoint.plans.sqlparts import round_half_away, rounded_mean

_COLS = "invoice_number, customer_id, gender, age, category, quantity, price, payment_method, invoice_date, shopping_mall"

CUSTOMER_OVERVIEW_SQL = f"SELECT {_COLS} FROM mall_invoices"

INVOICE_COUNT_SQL = 'SELECT COUNT(*) AS "count" FROM mall_invoices'

CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM mall_invoices"

_SPEND = "CAST(SUM(quantity) AS BIGINT) AS {q}, CAST(SUM(price) AS DECIMAL(19,2)) AS revenue"

SPEND_BY_MALL_SQL = f"""
SELECT shopping_mall, {_SPEND.format(q='orders')} FROM mall_invoices GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, shopping_mall ASC NULLS LAST
"""

SPEND_BY_GENDER_SQL = f"""
SELECT gender, {_SPEND.format(q='orders')} FROM mall_invoices GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, gender ASC NULLS LAST
"""

SPEND_BY_CATEGORY_SQL = f"""
SELECT category, {_SPEND.format(q='orders')} FROM mall_invoices GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, category ASC NULLS LAST
"""

SPEND_BY_YEAR_GENDER_SQL = f"""
SELECT CAST(year(invoice_date) AS INTEGER) AS year, gender, {_SPEND.format(q='sales')} FROM mall_invoices GROUP BY 1, 2
ORDER BY revenue DESC NULLS FIRST, year ASC NULLS LAST, gender ASC NULLS LAST
"""

SPEND_BY_YEAR_SQL = f"""
SELECT CAST(year(invoice_date) AS INTEGER) AS year, {_SPEND.format(q='sales')} FROM mall_invoices GROUP BY 1
ORDER BY revenue DESC NULLS FIRST, year ASC NULLS LAST
"""

_BASE = """
SELECT customer_id, gender, age, payment_method, shopping_mall,
       CAST(DATE '2024-01-01' - invoice_date AS INTEGER) AS last_date_order,
       CAST(SUM(quantity) AS BIGINT) AS total_orders, CAST(SUM(price) AS DECIMAL(19,2)) AS revenue
FROM mall_invoices GROUP BY customer_id, gender, age, payment_method, shopping_mall, invoice_date
"""

RFM_BASE_SQL = f"SELECT * FROM ({_BASE}) ORDER BY last_date_order ASC NULLS LAST"

_TIES = (
    "customer_id ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, payment_method ASC NULLS LAST, "
    "shopping_mall ASC NULLS LAST, last_date_order ASC NULLS LAST"
)

_TILES = f"""
SELECT *,
  CAST(NTILE(3) OVER (ORDER BY last_date_order ASC NULLS LAST, {_TIES}) AS INTEGER) AS rfm_recency,
  CAST(NTILE(3) OVER (ORDER BY total_orders ASC NULLS LAST, {_TIES}) AS INTEGER) AS rfm_frequency,
  CAST(NTILE(3) OVER (ORDER BY revenue ASC NULLS LAST, {_TIES}) AS INTEGER) AS rfm_monetary
FROM ({_BASE})
"""

RFM_TILES_SQL = _TILES

_SCORES = f"""
SELECT *, CAST(rfm_recency + rfm_frequency + rfm_monetary AS INTEGER) AS rfm_score,
       CAST(rfm_recency AS VARCHAR) || CAST(rfm_frequency AS VARCHAR) || CAST(rfm_monetary AS VARCHAR) AS rfm
FROM ({_TILES})
"""

RFM_SCORES_SQL = _SCORES

_SEGMENT = """CASE
  WHEN rfm IN ('311', '312') THEN 'new customers'
  WHEN rfm IN ('111', '112', '113', '121', '122', '131', '132', '133') THEN 'lost customers'
  WHEN rfm IN ('123', '211', '212', '221', '232', '313') THEN 'regular customers'
  WHEN rfm IN ('213', '222', '223', '231', '321', '322', '331') THEN 'loyal customers'
  WHEN rfm IN ('233', '323', '332', '333') THEN 'top customers'
END"""

RFM_SEGMENTATION_SQL = f"SELECT *, {_SEGMENT} AS rfm_segment FROM ({_SCORES})"

RFM_CUSTOMER_SEGMENTS_SQL = f"""
WITH base AS (
  SELECT customer_id, CAST(DATE '2024-01-01' - MAX(invoice_date) AS INTEGER) AS last_date_order,
         CAST(SUM(quantity) AS BIGINT) AS total_orders, CAST(SUM(price) AS DECIMAL(19,2)) AS revenue
  FROM mall_invoices GROUP BY customer_id
),
tiles AS (
  SELECT *,
    CAST(NTILE(3) OVER (ORDER BY last_date_order DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rfm_recency,
    CAST(NTILE(3) OVER (ORDER BY total_orders ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rfm_frequency,
    CAST(NTILE(3) OVER (ORDER BY revenue ASC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rfm_monetary
  FROM base
),
coded AS (
  SELECT *, CAST(rfm_recency AS VARCHAR) || CAST(rfm_frequency AS VARCHAR) || CAST(rfm_monetary AS VARCHAR) AS rfm
  FROM tiles
)
SELECT customer_id, last_date_order, total_orders, revenue, rfm_recency, rfm_frequency, rfm_monetary, rfm,
       {_SEGMENT} AS rfm_segment
FROM coded
"""

APPROX_DISTINCT_CUSTOMERS_BY_MALL_SQL = """
SELECT shopping_mall, COUNT(*) AS invoices, COUNT(DISTINCT customer_id) AS approx_customers
FROM mall_invoices GROUP BY shopping_mall
"""

CUSTOMER_RETENTION_BY_COHORT_SQL = """
WITH visits AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM mall_invoices
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(m) AS cohort FROM visits GROUP BY customer_id),
active AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, v.m) AS INTEGER) AS months_since, COUNT(*) AS customers
  FROM visits v JOIN firsts f ON v.customer_id = f.customer_id GROUP BY 1, 2
)
SELECT CAST(year(a.cohort) AS INTEGER) AS cohort_year, CAST(month(a.cohort) AS INTEGER) AS cohort_month, a.months_since,
       a.customers, s.customers AS cohort_customers,
       CAST(CAST((200 * 100 * a.customers + s.customers) // (2 * s.customers) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS retention_pct
FROM active a JOIN (SELECT cohort, customers FROM active WHERE months_since = 0) s ON a.cohort = s.cohort
"""

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH base AS (
  SELECT CAST(year(invoice_date) AS INTEGER) AS year, customer_id,
         CAST(make_date(CAST(year(invoice_date) AS INTEGER) + 1, 1, 1) - MAX(invoice_date) AS INTEGER) AS last_date_order,
         CAST(SUM(quantity) AS BIGINT) AS total_orders, CAST(SUM(price) AS DECIMAL(19,2)) AS revenue
  FROM mall_invoices WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2
),
tiles AS (
  SELECT year, customer_id,
    CAST(NTILE(3) OVER (PARTITION BY year ORDER BY last_date_order DESC NULLS LAST, customer_id ASC NULLS LAST) AS VARCHAR) ||
    CAST(NTILE(3) OVER (PARTITION BY year ORDER BY total_orders ASC NULLS LAST, customer_id ASC NULLS LAST) AS VARCHAR) ||
    CAST(NTILE(3) OVER (PARTITION BY year ORDER BY revenue ASC NULLS LAST, customer_id ASC NULLS LAST) AS VARCHAR) AS rfm
  FROM base
),
seg AS (SELECT year, customer_id, {_SEGMENT} AS rfm_segment FROM tiles)
SELECT a.year, a.rfm_segment AS from_segment, b.rfm_segment AS to_segment, COUNT(*) AS customers
FROM seg a JOIN seg b ON a.customer_id = b.customer_id AND b.year = a.year + 1
GROUP BY 1, 2, 3
"""

SPEND_BY_AGE_BAND_SQL = f"""
WITH b AS (SELECT *, CAST(floor(age / 10) * 10 AS INTEGER) AS age_from FROM mall_invoices)
SELECT age_from, age_from + 9 AS age_to, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS invoices,
       {_SPEND.format(q='orders')}, {rounded_mean('price', 2, 2, 'DECIMAL(19,2)')} AS avg_invoice
FROM b GROUP BY 1
ORDER BY age_from ASC NULLS LAST
"""

PAYMENT_MIX_BY_MALL_SQL = f"""
WITH per AS (
  SELECT shopping_mall, payment_method, COUNT(*) AS invoices, SUM(price) AS r FROM mall_invoices GROUP BY 1, 2
),
tot AS (SELECT *, SUM(r) OVER (PARTITION BY shopping_mall) AS t FROM per)
SELECT shopping_mall, payment_method, invoices, CAST(r AS DECIMAL(19,2)) AS revenue,
       {round_half_away('r * 10000', 't * 100')} AS pct_of_mall
FROM tot
ORDER BY shopping_mall ASC NULLS LAST, revenue DESC NULLS FIRST, payment_method ASC NULLS LAST
"""

REPEAT_CUSTOMERS_BY_MALL_SQL = f"""
WITH per AS (
  SELECT shopping_mall, customer_id, COUNT(DISTINCT invoice_number) AS n
  FROM mall_invoices WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
m AS (
  SELECT shopping_mall, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n > 1) AS repeat_customers, SUM(n) AS invoices
  FROM per GROUP BY 1
)
SELECT shopping_mall, customers, repeat_customers,
       {round_half_away('repeat_customers * 100', 'customers')} AS pct_repeat,
       {round_half_away('invoices', 'customers')} AS invoices_per_customer
FROM m
ORDER BY pct_repeat DESC NULLS FIRST, shopping_mall ASC NULLS LAST
"""

BASKET_CATEGORY_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id, invoice_date, category FROM mall_invoices
  WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND category IS NOT NULL
)
SELECT x.category AS category_a, y.category AS category_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.invoice_date = y.invoice_date AND x.category < y.category
GROUP BY 1, 2
"""
