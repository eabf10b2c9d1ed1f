"""Dates written as text in several layouts, parsed by the shape of the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts recognised by exact shape, d an ASCII digit:
#   dddd-dd-dd  year-month-day
#   dd/dd/dddd  month/day/year
#   dd-dd-dddd  day-month-year
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z", "dd-MM-yyyy"),
)


def _try_to_date(c: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(fmt))


def parse_date_by_shape(c: Column | str, strict: bool = False) -> Column:
    """Parse date text whose layout is chosen by its exact, untrimmed shape.

    Text of any other shape (unpadded ``3/4/2024``, a leading space, ``''``, a
    trailing newline), NULL, and impossible dates (``2023-13-01``,
    ``2024-02-30``) give NULL.  With ``strict=True`` an impossible date of a
    recognised shape raises an error instead.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for pattern, fmt in DATE_LAYOUTS:
        parsed = _try_to_date(col, fmt)
        if strict:
            parsed = F.coalesce(parsed, F.raise_error(F.concat(F.lit("impossible date: "), col)).cast("date"))
        cond = col.rlike(pattern)
        out = F.when(cond, parsed) if out is None else out.when(cond, parsed)
    return out


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-free timestamp to another, whatever the session's time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")
