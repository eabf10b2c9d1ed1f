"""Reusable DuckDB SQL fragments for the reference SQL of each report.

The reference SQL states what a report returns in plain SQL over the raw
tables, registered as views under their table names; tests run it in DuckDB
and compare with the Spark result.
"""

from __future__ import annotations


def money(col: str) -> str:
    """Money text to DECIMAL(18,2): trim spaces, drop '$' and ',', plain numerals only."""
    t = f"translate(trim({col}, ' '), '$,', '')"
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DECIMAL(18,2)) END)"


def round_half_away(num: str, den: str, places: int = 2, dtype: str = "DECIMAL(38,2)") -> str:
    """Exact integer quotient num/den rounded half away from zero to ``places``."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    s = 10**places
    q = f"((2 * {s} * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(38,{places})) / {s} AS {dtype}) END)"


def rounded_mean(col: str, scale: int, places: int = 2, dtype: str = "DECIMAL(38,2)") -> str:
    """Exact mean of the non-NULL values of ``col`` rounded once, half away from zero."""
    unscaled = f"CAST(SUM({col}) * {10**scale} AS HUGEINT)"
    return f"(CASE WHEN COUNT({col}) > 0 THEN {round_half_away(unscaled, f'COUNT({col}) * {10**scale}', places, dtype)} END)"


PRODUCTS = (
    "(SELECT product_id, product_name, product_category, "
    f"{money('product_cost')} AS product_cost, {money('product_price')} AS product_price FROM toy_products)"
)
