"""Comparison of a Spark result with a DuckDB result, as sorted row lists."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0)
                 for x in row)


def spark_rows(df, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in df.collect()), key=_key)


def duck_rows(con, sql, columns, digits):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql, digits: int = 6, rel: float = 1e-9):
    """The Spark frame and the SQL result hold the same multiset of rows."""
    columns = df.columns
    got = spark_rows(df, columns, digits)
    want = duck_rows(con, sql, columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if g != w:
            same = all(a == b or (isinstance(a, float) and isinstance(b, float)
                                  and math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits))
                       for a, b in zip(g, w))
            if not same:
                bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
