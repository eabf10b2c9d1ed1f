"""Reference SQL (DuckDB) for customer accounts."""

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND contains(email, '@')
),
reached(customer_id, other_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_orders WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, there.customer_id
    FROM reached
    JOIN addresses AS here ON here.customer_id = reached.other_id
    JOIN addresses AS there ON there.email = here.email
)
SELECT customer_id, min(other_id) AS account_id
FROM reached
GROUP BY customer_id
"""
