"""Reference SQL (DuckDB) for the order cleaning steps."""

from tillpoint.plans.sqlparts import money

_RAW = (
    "order_id, customer_id, customer_name, email, order_date, product_category, order_amount, payment_method, "
    "country, state, signup_date, ingested_at"
)


def _tl(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def _date(c: str) -> str:
    return f"""(CASE
  WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE)
END)"""


_CATEGORY = f"(CASE {_tl('product_category')} WHEN 'electrnics' THEN 'electronics' WHEN 'home&kitchen' THEN 'home & kitchen' ELSE {_tl('product_category')} END)"
_COUNTRY = f"(CASE WHEN {_tl('country')} IN ('usa', 'us', 'u.s.') THEN 'united states' ELSE {_tl('country')} END)"
_STATE = (
    f"(CASE {_tl('state')} WHEN 'ca' THEN 'california' WHEN 'ny' THEN 'new york' WHEN 'tx' THEN 'texas' "
    f"WHEN 'pa' THEN 'pennsylvania' ELSE {_tl('state')} END)"
)
_PAYMENT = f"(CASE {_tl('payment_method')} WHEN 'creditcard' THEN 'credit card' WHEN 'paypal' THEN 'pay pal' ELSE {_tl('payment_method')} END)"
_NAN = "(CASE WHEN lower(order_amount) = 'nan' THEN NULL ELSE order_amount END)"
_EMAIL = "(CASE WHEN email IS NULL OR email = '' THEN 'unknown' ELSE email END)"
_PAYMENT_FILLED = f"(CASE WHEN {_PAYMENT} IS NULL OR {_PAYMENT} = '' THEN 'unknown' ELSE {_PAYMENT} END)"

_CLEAN = {
    "customer_id": "customer_id",
    "customer_name": "trim(customer_name, ' ')",
    "email": _EMAIL,
    "order_date": _date("order_date"),
    "product_category": _CATEGORY,
    "order_amount": money(_NAN),
    "payment_method": _PAYMENT_FILLED,
    "country": _COUNTRY,
    "state": _STATE,
    "signup_date": _date("signup_date"),
}

ORDERS_OVERVIEW_SQL = f"SELECT {_RAW} FROM raw_orders"

STAGE_COPY_ORDERS_SQL = ORDERS_OVERVIEW_SQL

CSV_ROUND_TRIP_ORDERS_SQL = f"""
SELECT order_id, {', '.join(f"NULLIF({c}, '') AS {c}" for c in ['customer_id', 'customer_name', 'email', 'order_date', 'product_category', 'order_amount', 'payment_method', 'country', 'state', 'signup_date'])}, ingested_at
FROM raw_orders
"""

STANDARDIZE_ORDER_TEXT_SQL = f"""
SELECT order_id, customer_id, trim(customer_name, ' ') AS customer_name, email, order_date,
       {_tl('product_category')} AS product_category, order_amount, {_tl('payment_method')} AS payment_method,
       {_tl('country')} AS country, {_tl('state')} AS state, signup_date, ingested_at
FROM raw_orders
"""

NORMALIZE_CATEGORIES_SQL = f"SELECT order_id, {_CATEGORY} AS product_category FROM raw_orders"

NULL_NAN_AMOUNTS_SQL = f"SELECT order_id, {_NAN} AS order_amount FROM raw_orders"

PARSE_ORDER_AMOUNTS_SQL = f"SELECT order_id, {money('order_amount')} AS order_amount FROM raw_orders"

NULL_INVALID_DATES_SQL = "SELECT order_id, CASE WHEN order_date = '2023-13-01' THEN NULL ELSE order_date END AS order_date FROM raw_orders"

DISTINCT_ORDER_DATES_SQL = "SELECT DISTINCT order_date FROM raw_orders ORDER BY order_date ASC NULLS LAST"

ORDER_DATE_TEXTS_SQL = f"""
WITH t AS (
  SELECT 'order_date' AS column_name, order_date AS raw_text FROM raw_orders
  UNION ALL SELECT 'signup_date', signup_date FROM raw_orders
),
c AS (SELECT column_name, raw_text, COUNT(*) AS rows FROM t GROUP BY 1, 2)
SELECT column_name, raw_text, rows, {_date('raw_text')} AS parsed_date FROM c
"""

PARSE_ORDER_DATES_SQL = f"SELECT order_id, {_date('order_date')} AS order_date FROM raw_orders"

PARSE_SIGNUP_DATES_SQL = f"SELECT order_id, {_date('signup_date')} AS signup_date FROM raw_orders"

FILL_MISSING_CONTACTS_SQL = f"""
SELECT order_id, {_EMAIL} AS email,
       CASE WHEN {_tl('payment_method')} IS NULL OR {_tl('payment_method')} = '' THEN 'unknown' ELSE {_tl('payment_method')} END AS payment_method
FROM raw_orders
"""

NORMALIZE_COUNTRY_SQL = f"SELECT order_id, {_COUNTRY} AS country FROM raw_orders"

NORMALIZE_STATE_SQL = f"SELECT order_id, {_STATE} AS state FROM raw_orders"

NORMALIZE_PAYMENT_SQL = f"SELECT order_id, {_PAYMENT} AS payment_method FROM raw_orders"

CLEANED_COLUMNS = ", ".join(f"{e} AS {c}" for c, e in _CLEAN.items())
"""The cleaned columns between order_id and ingested_at, as a SELECT list over raw columns."""

CLEAN_CUSTOMER_ORDERS_SQL = f"""
SELECT order_id, {CLEANED_COLUMNS}, ingested_at FROM raw_orders
"""

ORDER_CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS null_before,
       COUNT(*) - COUNT({e}) AS null_after,
       COUNT(CASE WHEN {c} IS DISTINCT FROM CAST({e} AS VARCHAR) THEN 1 END) AS changed
FROM raw_orders"""
    for c, e in _CLEAN.items()
)

APPROX_ORDER_AMOUNT_QUANTILES_SQL = f"""
SELECT {_CATEGORY} AS product_category, COUNT({money(_NAN)}) AS amounts,
       quantile_disc({money(_NAN)}, 0.5) AS p50, quantile_disc({money(_NAN)}, 0.9) AS p90
FROM raw_orders GROUP BY 1
"""
