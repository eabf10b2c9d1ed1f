"""Column functions: each takes and returns a ``Column`` built from Spark built-ins."""

from tillpoint.functions.dates import parse_date_by_shape
from tillpoint.functions.money import (
    format_count,
    format_money,
    format_percent,
    parse_money,
    to_money,
)
from tillpoint.functions.stats import rounded_mean, round_half_away
from tillpoint.functions.text import canonicalize, fill_missing, null_sentinels, trim_lower, trim_spaces

__all__ = [
    "canonicalize",
    "fill_missing",
    "format_count",
    "format_money",
    "format_percent",
    "null_sentinels",
    "parse_date_by_shape",
    "parse_money",
    "round_half_away",
    "rounded_mean",
    "to_money",
    "trim_lower",
    "trim_spaces",
]
