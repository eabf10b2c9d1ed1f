"""Reference SQL (DuckDB) for the ingest jobs: each loads its input unchanged."""

from tillpoint.plans.sqlparts import PRODUCTS

INGEST_TOY_SALES_SQL = "SELECT sale_id, date_of_transaction, store_id, product_id, units_sold, loaded_at FROM toy_sales"

INGEST_TOY_INVENTORY_SQL = "SELECT store_id, product_id, stock_on_hand FROM toy_inventory"

INGEST_TOY_PRODUCTS_SQL = f"SELECT * FROM {PRODUCTS}"

INGEST_MALL_INVOICES_SQL = (
    "SELECT invoice_number, customer_id, gender, age, category, quantity, price, payment_method, invoice_date, "
    "shopping_mall FROM mall_invoices"
)
