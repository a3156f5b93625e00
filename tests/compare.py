"""Order-insensitive comparison of a Spark result with an answer stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def _float_free(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close_rows(a, b) -> bool:
    return all(
        math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5) if isinstance(x, float) and isinstance(y, float) else x == y
        for x, y in zip(a, b)
    )


def _match_with_tolerance(missing: Counter, extra: Counter) -> bool:
    """Pair rows that differ only in float columns by a rounding error."""
    left = sorted(missing.elements(), key=lambda r: repr(_float_free(r)))
    right = sorted(extra.elements(), key=lambda r: repr(_float_free(r)))
    return len(left) == len(right) and all(_close_rows(a, b) for a, b in zip(left, right))


def assert_same(df, con, sql: str) -> None:
    """Spark result and DuckDB answer hold the same rows, counting repeats (floats to rounding error)."""
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    if missing and _match_with_tolerance(missing, extra):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
