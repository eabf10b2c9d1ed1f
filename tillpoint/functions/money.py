"""Money as exact decimals: parsing spreadsheet text, totals and display text.

Amounts are ``decimal(18,2)`` from the moment they are parsed and totals are
``decimal(19,2)``; nothing passes through a double, so sums are exact and
results repeat bit for bit on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.schemas import MONEY, MONEY_TOTAL

# A plain decimal numeral: optional leading minus, digits, optional fraction.
# ``\z`` anchors at the true end of text (``$`` would also accept a final newline).
PLAIN_NUMERAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """Text trimmed of spaces with every '$' and ',' removed."""
    return F.translate(F.trim(_col(c)), "$,", "")


def parse_money(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """Parse money text such as ``'$1,299.99 '`` into an exact decimal.

    Spaces are trimmed at both ends and every ``$`` and ``,`` removed; what is
    left must be a plain numeral, which is rounded half away from zero to the
    type's scale.  Anything else (``'N/A'``, ``''``, ``'12..5'``, ``'NaN'``)
    and NULL give NULL.
    """
    t = money_text(c)
    return F.when(t.rlike(PLAIN_NUMERAL), t.try_cast(dtype))


def unreadable_money(c: Column | str) -> Column:
    """True where non-NULL, non-empty money text does not parse."""
    raw = _col(c)
    return raw.isNotNull() & (raw != F.lit("")) & parse_money(raw).isNull()


def to_money(c: Column | str) -> Column:
    """Cast a sum to the money total type ``decimal(19,2)``."""
    return _col(c).cast(MONEY_TOTAL)


def _grouped(c: Column, places: int) -> Column:
    return F.format_number(F.abs(c), places)


def format_money(c: Column | str) -> Column:
    """Render money as ``$1,234.50``; negatives as ``-$1,234.50``; NULL stays NULL."""
    x = _col(c).cast(MONEY_TOTAL)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, F.lit("$"), _grouped(x, 2)))


def format_count(c: Column | str) -> Column:
    """Render a whole number with ',' between groups of three digits, unpadded."""
    x = _col(c).cast("bigint")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNotNull(), F.concat(sign, _grouped(x, 0)))


def format_percent(c: Column | str) -> Column:
    """Render a two-place decimal as ``12.30%``; NULL stays NULL."""
    return F.concat(_col(c).cast("decimal(38,2)").cast("string"), F.lit("%"))


__all__ = [
    "MONEY",
    "PLAIN_NUMERAL",
    "format_count",
    "format_money",
    "format_percent",
    "money_text",
    "parse_money",
    "to_money",
    "unreadable_money",
]
