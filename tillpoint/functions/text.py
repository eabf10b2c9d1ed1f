"""Text standardisation: trimming, case folding, synonym maps and sentinels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove the space character (U+0020) at both ends; tabs and other blanks stay."""
    return F.trim(_col(c))


def trim_lower(c: Column | str) -> Column:
    """Trim spaces, then apply Unicode lower case."""
    return F.lower(F.trim(_col(c)))


def canonicalize(c: Column | str, synonyms: Mapping[str, str]) -> Column:
    """Replace listed values by their canonical spelling; others and NULL pass through.

    The lookup is a literal map inside the generated code, so it costs one
    hash probe per row and never joins or shuffles.
    """
    col = _col(c)
    if not synonyms:
        return col
    pairs = []
    for k, v in synonyms.items():
        pairs.extend([F.lit(k), F.lit(v)])
    mapping = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(mapping, col), col)


def null_sentinels(c: Column | str, values: Iterable[str], ignore_case: bool = False) -> Column:
    """NULL where the untrimmed text equals one of ``values`` (optionally ignoring case)."""
    col = _col(c)
    vals = list(values)
    if ignore_case:
        hit = F.lower(col).isin([v.lower() for v in vals])
    else:
        hit = col.isin(vals)
    return F.when(hit, F.lit(None).cast("string")).otherwise(col)


def fill_missing(c: Column | str, value: str = "unknown") -> Column:
    """Replace NULL or the empty string by ``value``; ``fillna`` would miss ''."""
    col = _col(c)
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(value))
