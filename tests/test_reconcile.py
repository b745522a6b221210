"""Reconciled forecasts; all amounts are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from spendcast.operators.reconcile import NODE_KEYS, reconciled
from spendcast.schemas import SERIES_KEYS

MONTH = dt.date(2024, 1, 31)


def least_change(alone, groups, own):
    """The same problem for every single series, by many small projected steps."""
    member = np.array([[s in g for s in range(len(alone))] for g in groups], dtype=float)
    size = np.maximum(own, member @ alone)
    live, x = alone > 0, alone.copy()
    curve = np.diag(np.where(live, 1 / np.where(live, alone, 1), 0)) + member.T @ np.diag(1 / size) @ member
    scale = np.sqrt(np.where(live, alone, 1))
    step = 1 / np.linalg.eigvalsh(curve * np.outer(scale, scale)).max()
    for _ in range(20_000):
        slope = np.where(live, (x - alone) / np.where(live, alone, 1), 0) + member.T @ ((member @ x - own) / size)
        x = np.where(live, np.maximum(x - step * scale ** 2 * slope, 0), 0)
    return x


@pytest.mark.parametrize("seed", range(3))
def test_forecasts_add_up_with_the_least_change(spark, seed):
    rng = np.random.default_rng(seed)
    series = [(p, f"cc{i}", c, "item") for p in ("P", "Q", None) for c in ("A", None) for i in range(2)]
    alone = rng.uniform(1, 100, len(series)).round(2)
    alone[3] = 0
    levels = [("property", 0, p) for p in ("P", "Q", None)] + [("category", 2, c) for c in ("A", None)] + [("group", None, None)]
    groups = [[s for s, key in enumerate(series) if at is None or key[at] == value] for _, at, value in levels]
    own = np.array([alone[g].sum() for g in groups]) * rng.uniform(0, 3, len(groups))
    own[0] = 0  # pulls its series down to nothing
    nodes = [(level, *[value if k == at else None for k in range(4)], MONTH, float(a)) for (level, at, value), a in zip(levels, own)]
    text = ", ".join(f"{k} string" for k in SERIES_KEYS) + ", booking_date date, predicted double"
    found = reconciled(spark.createDataFrame([(*k, MONTH, float(a)) for k, a in zip(series, alone)], text),
                       spark.createDataFrame(nodes, "level string, " + text)).collect()
    assert len(found) == len(series) + len(nodes)
    by_node = {tuple(r[k] for k in NODE_KEYS): r for r in found}
    expected = least_change(alone, groups, own)
    for key, value in zip(series, expected):
        assert by_node[("series", *key)]["predicted"] == pytest.approx(value, abs=0.01)
    for node, group in zip(nodes, groups):
        row = by_node[node[:5]]
        assert row["alone"] == node[6] and row["plain_sum"] == pytest.approx(alone[group].sum())
        assert row["predicted"] == pytest.approx(expected[group].sum(), abs=0.02)


def test_nothing_to_forecast(spark):
    text = ", ".join(f"{k} string" for k in SERIES_KEYS) + ", booking_date date, predicted double"
    none = spark.createDataFrame([], text)
    assert reconciled(none, spark.createDataFrame([], "level string, " + text)).count() == 0
    zero = spark.createDataFrame([("P", "c", "A", "i", MONTH, 0.0)], text)
    above = spark.createDataFrame([("group", None, None, None, None, MONTH, 5.0)], "level string, " + text)
    assert {r["predicted"] for r in reconciled(zero, above).collect()} == {0.0}
