"""Several exact table-wide NTILEs at once, without sorting the table.

``ntile(k)`` is decided by k - 1 rows, those at which a new tile begins.  They are
found by selection: a small sample of keys narrows down where each such row
lies, one count over the table tells which side of the chosen keys it is on, and so on
until few enough rows are left to look at.  All measures share each pass, and
passes read only the columns of the order.  One projection then gives every row its tiles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SAMPLE = 4000
"""Rows that a pass samples for each new tile."""

FEW = 5000
"""Rows among which the first row of a tile is picked directly."""


@dataclass
class _Cut:
    """The first row of a tile: its place in the order, and the keys between which it lies."""

    order: int
    place: int
    inside: int
    below: int = 0
    low: tuple | None = None
    high: tuple | None = None
    key: tuple | None = None


class _Order:
    """Keys of one order: values ascending, NULLs last; compared in the plan and, once fetched, in Python."""

    def __init__(self, df: DataFrame, columns: Sequence[Column], number: int) -> None:
        self.names = [f"__{number}_{n}" for n in range(len(columns))]
        self.columns = [c.alias(name) for c, name in zip(columns, self.names)]
        self.schema: StructType = df.select(*self.columns).schema
        self.key = self._struct([c.isNull() for c in columns], columns)

    def _struct(self, missing: Sequence[Column], values: Sequence[Column]) -> Column:
        pairs = zip(self.names, missing, values)
        return F.struct(*[c.alias(name + kind) for name, gone, value in pairs for kind, c in (("m", gone), ("v", value))])

    def literal(self, key: tuple) -> Column:
        values = [F.lit(value).cast(field.dataType) for value, field in zip(key[1::2], self.schema)]
        return self._struct([F.lit(gone) for gone in key[::2]], values)

    def inside(self, cut: _Cut) -> Column:
        found = F.lit(True)
        if cut.low is not None:
            found = found & (self.key >= self.literal(cut.low))
        if cut.high is not None:
            found = found & (self.key < self.literal(cut.high))
        return found


def _fetch(df: DataFrame, orders: list[_Order], cuts: list[_Cut], limit: int | None) -> list[list[tuple]]:
    """Sorted keys between the bounds of each cut: all, or about ``limit`` of them, in one pass."""
    chosen = []
    for n, cut in enumerate(cuts):
        keep = orders[cut.order].inside(cut)
        if limit is not None and cut.inside > limit:
            keep = keep & (F.rand(n) < limit / cut.inside)
        chosen.append(F.when(keep, F.lit(n)))
    used = [orders[n] for n in sorted({cut.order for cut in cuts})]
    rows = df.select(F.array_compact(F.array(*chosen)).alias("__cuts"), *[c for order in used for c in order.columns]).where(F.size("__cuts") > 0)
    table = rows.toArrow()
    values = {name: table[name].to_pylist() for name in table.column_names}
    found: list[list[tuple]] = [[] for _ in cuts]
    keys = {id(order): [tuple(x for value in key for x in (value is None, value)) for key in zip(*(values[name] for name in order.names))] for order in used}
    for row, numbers in enumerate(values["__cuts"]):
        for n in numbers:
            found[n].append(keys[id(orders[cuts[n].order])][row])
    return [sorted(part) for part in found]


def _narrow(df: DataFrame, orders: list[_Order], cuts: list[_Cut]) -> None:
    """Bring the bounds of every cut closer together."""
    tried = []
    for cut, sample in zip(cuts, _fetch(df, orders, cuts, SAMPLE)):
        share = (cut.place - cut.below) / cut.inside
        middle, reach = share * len(sample), 4 * sqrt(len(sample) * share * (1 - share)) + 2
        for at in (int(middle - reach), int(middle + reach) + 1):
            if 0 <= at < len(sample):
                tried.append((cut, sample[at]))
    if not tried:
        return
    counts = df.agg(*[F.count_if(orders[cut.order].key < orders[cut.order].literal(key)).alias(f"c{n}") for n, (cut, key) in enumerate(tried)]).first()
    for (cut, key), below in zip(tried, counts):
        if below <= cut.place and below >= cut.below:
            cut.inside -= below - cut.below
            cut.low, cut.below = key, below
        elif below > cut.place and below < cut.below + cut.inside:
            cut.inside, cut.high = below - cut.below, key


def global_ntiles(df: DataFrame, measures: Mapping[str, Sequence[Column]], k: int) -> DataFrame:
    """Add one column per measure: ``ntile(k)`` of the whole table in that measure's order.

    Each order is a list of columns, ascending with NULLs last, that together differ
    between any two rows; equal keys share a tile.  ``df`` is read several times, so
    it should be a stored table.  An empty table gives no rows.
    """
    total = df.count()
    orders = [_Order(df, columns, n) for n, columns in enumerate(measures.values())]
    places = [place for tile in range(1, k) if (place := tile * (total // k) + min(tile, total % k)) < total]
    cuts = [_Cut(order, place, total) for order in range(len(orders)) for place in places]
    while waiting := [cut for cut in cuts if cut.inside > FEW]:
        before = [cut.inside for cut in waiting]
        _narrow(df, orders, waiting)
        if before == [cut.inside for cut in waiting]:
            raise ValueError("the order of a tile leaves thousands of rows tied; add columns that tell them apart")
    if cuts:
        for cut, keys in zip(cuts, _fetch(df, orders, cuts, None)):
            cut.key = keys[cut.place - cut.below]
    tiles = {}
    for n, (name, order) in enumerate(zip(measures, orders)):
        reached = [F.when(order.key >= order.literal(cut.key), 1).otherwise(0) for cut in cuts if cut.order == n]
        tiles[name] = sum(reached, F.lit(1)).cast("int")
    return df.withColumns(tiles)
