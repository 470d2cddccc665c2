"""Exact quantiles without sorting or copying a table.

Sketched quantiles first fence in the wanted value of every column; counts say how
many values lie below the fence.  What is inside is a small share of the rows and is
fenced in again, until so few different values are left that they can be counted one
by one.  Each step is one aggregate over the table for all columns together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # a sketched quantile is off by at most one rank in so many
FEW = 10_000  # values of a column that are counted one by one


@dataclass
class _Search:
    """Where the wanted values of a column lie: ``below`` values are smaller than ``low``, ``inside`` within the fence."""

    low: float
    high: float
    below: int
    inside: int
    position: float  # among all values, from 0
    shrinking: bool = True  # a fence around a few frequent values stays as it is

    def is_wide(self) -> bool:
        return self.shrinking and self.inside > FEW and self.low < self.high

    def share(self, ranks: int) -> float:
        """The position inside the fence as a share, moved by so many ranks of the sketch."""
        return min(1.0, max(0.0, (self.position - self.below) / max(self.inside - 1, 1) + ranks / ACCURACY))


def exact_quantiles(df: DataFrame, columns: list[str], q: float = 0.5) -> dict[str, float | None]:
    """The ``q`` quantile of each column's non-null values, between the two nearest ones if it falls there; None without values."""
    value = {c: F.col(c).cast("double") for c in columns}

    def within(c: str, s: _Search) -> Column:
        return value[c].between(s.low, s.high)

    first = df.agg(*(f(value[c]) for c in columns for f in (F.count, F.min, F.max))).first()
    searches = {}
    for c, (n, low, high) in zip(columns, zip(first[::3], first[1::3], first[2::3])):
        if n:
            searches[c] = _Search(low, high, 0, n, q * (n - 1))
    if not searches:
        return dict.fromkeys(columns)

    while wide := {c: s for c, s in searches.items() if s.is_wide()}:
        fences = df.agg(*(
            F.percentile_approx(F.when(within(c, s), value[c]), [s.share(-3), s.share(3)], ACCURACY) for c, s in wide.items()
        )).first()
        counts = df.agg(*(
            count for c, (low, high) in zip(wide, fences) for count in (F.count_if(value[c] < low), F.count_if(value[c].between(low, high)))
        )).first()
        for s, (low, high), below, inside in zip(wide.values(), fences, counts[::2], counts[1::2]):
            s.shrinking = inside < s.inside
            s.low, s.high, s.below, s.inside = low, high, below, inside

    fenced = [F.when(within(c, s), F.struct(F.lit(c).alias("name"), value[c].alias("value"))) for c, s in searches.items()]
    counted = df.select(F.explode(F.array_compact(F.array(*fenced))).alias("v")).groupBy("v.name", "v.value").agg(F.count(F.lit(1)).alias("n")).collect()
    result: dict[str, float | None] = dict.fromkeys(columns)
    for c, s in searches.items():
        passed, ends, whole = s.below, {}, math.floor(s.position)
        for row in sorted((r for r in counted if r.name == c), key=lambda r: r.value):
            ends |= {rank: row.value for rank in (whole, math.ceil(s.position)) if passed <= rank < passed + row.n}
            passed += row.n
        result[c] = ends[whole] + (ends[math.ceil(s.position)] - ends[whole]) * (s.position - whole)
    return result
