"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as _dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: widths differ"
        for j, (va, ve) in enumerate(zip(ra, re_)):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, f"row {i} col {j}: {va} != {ve}\n{ra}\n{re_}"
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {va} != {ve}\n{ra}\n{re_}"
            else:
                assert va == ve, f"row {i} col {j}: {va!r} != {ve!r}\n{ra}\n{re_}"
