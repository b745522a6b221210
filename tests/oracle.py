"""Comparison of Spark results with DuckDB statements over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["bookings", "item_mapping", "categories", "item_corrections", "exam_train",
          "exam_test"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _close(a, b, rel: float, step: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=step)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, step) for x, y in zip(a, b))
    return a == b


def _pair_leftovers(missing: Counter, extra: Counter, rel: float, step: float
                    ) -> tuple[Counter, Counter]:
    """Match rows left over after rounding that agree within a relative tolerance."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing):
        for e in list(extra):
            while missing[m] and extra[e] and _close(m, e, rel, step):
                missing[m] -= 1
                extra[e] -= 1
    return +missing, +extra


def compare(df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-6) -> None:
    """Assert the Spark frame and the statement hold the same rows (as multisets).

    Doubles are rounded to ``digits`` places; rows that then differ only by a rounding step
    are paired up.
    """
    cols, expected = duckdb_rows(sql, data_dir)
    actual = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a, e = normalise(actual, digits), normalise(expected, digits)
    missing, extra = _pair_leftovers(e - a, a - e, rel, 1.5 * 10 ** -digits)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
