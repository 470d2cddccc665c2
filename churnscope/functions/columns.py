"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.constants import CATEGORY_VALUES, RISK_TIERS, SEGMENT_TACTICS


def category_key(col: Column) -> Column:
    """Matching key of a category text: outer blanks dropped, lower case, '-' as '_'."""
    trimmed = F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")
    return F.lower(F.translate(trimmed, "-", "_"))


def canonical_category(col: Column, values: list[str]) -> Column:
    """Map free-typed category text to its canonical value; unknown text gives NULL."""
    pairs = []
    for value in values:
        pairs += [F.lit(value.lower()), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), category_key(col))


def clean_categories(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace every category column present in ``df`` by its canonical value."""
    names = [c for c in (columns or list(CATEGORY_VALUES)) if c in df.columns]
    return df.withColumns({c: canonical_category(F.col(c), CATEGORY_VALUES[c]) for c in names})


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(col), col)


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, 0 when it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("int")


def half_away_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both arguments are whole numbers (counts, sums of whole numbers or of
    cents), so the rounding is done in exact integer arithmetic and no
    floating-point error can move a tie.  NULL when the denominator is 0.
    """
    scale = 10**places
    num = numerator.cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    # floor((2 * |num| * scale + den) / (2 * den)), computed as an exact multiple
    top = F.abs(num) * (2 * scale) + den
    bottom = den * 2
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("double")
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den > 0, signed / F.lit(float(scale)))


def cents(col: Column) -> Column:
    """Money as a whole number of cents (the value is rounded to 2 dp first)."""
    return F.round(col * 100).cast("long")


def round_half_even(col: Column, places: int) -> Column:
    """Round the double value to ``places`` with ties to even: ``rint(x * 10^d) / 10^d``."""
    scale = float(10**places)
    return F.rint(col * scale) / F.lit(scale)


def risk_tier(probability: Column) -> Column:
    """'Low' for (0, 0.3], 'Medium' for (0.3, 0.6], 'High' for (0.6, 1], else NULL."""
    expr = None
    for label, low, high in RISK_TIERS:
        cond = (probability > F.lit(low)) & (probability <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def retention_tactic(label: Column) -> Column:
    """Retention tactic of a named segment; any other label gives NULL."""
    pairs = []
    for name, tactic in SEGMENT_TACTICS.items():
        pairs += [F.lit(name), F.lit(tactic)]
    return F.try_element_at(F.create_map(*pairs), label)


def months_between_calendar(start: Column, as_of: _dt.datetime) -> Column:
    """Calendar months from ``start`` to ``as_of``: 12 * years + months, days ignored."""
    return (
        (F.lit(as_of.year) - F.year(start)) * 12 + (F.lit(as_of.month) - F.month(start))
    ).cast("long")


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp-without-time-zone literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: _dt.datetime | _dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")
