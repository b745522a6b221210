"""Forecasts of series, categories, properties and the whole group that add up.

Each node of the hierarchy has a forecast of its own. Of all non-negative forecasts that add up, the
reconciled one has the least sum of squared changes, each divided by the node's size. A series' size is
its own forecast, so all series that share property and category change by the same factor. Only these
factors are solved for, month by month: the work there grows with properties and categories, not series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.operators.series import join_series, money_sum
from spendcast.schemas import SERIES_KEYS

# What the nodes of each level above the series have in common.
LEVELS = {"category": ["category_standard"], "property": ["property_name"], "group": []}
NODE_KEYS = ["level", *SERIES_KEYS]
CELL = ["booking_date", "property_name", "category_standard"]
MAX_STEPS = 200


def _as_node(df: DataFrame, level: str, columns: list[str]) -> DataFrame:
    held = SERIES_KEYS if level == "series" else LEVELS[level]
    keys = [F.col(k) if k in held else F.lit(None).cast("string").alias(k) for k in SERIES_KEYS]
    return df.select(F.lit(level).alias("level"), *keys, *columns)


def node_weeks(weekly: DataFrame) -> DataFrame:
    """The weekly amounts of every category, every property and the group, as series of their own."""
    parts = [_as_node(weekly.groupBy(*keys, "booking_date").agg(money_sum().alias("gross_amount")), level, ["booking_date", "gross_amount"])
             for level, keys in LEVELS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def cell_factors(amounts: np.ndarray, nodes: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """What to multiply each cell's ``amounts`` (all above 0) by.

    Row ``i`` of ``nodes`` holds the positions in ``alone`` of the nodes that contain cell ``i``. Each node
    has a price, its relative change; a cell's factor is 1 less the prices of its nodes, and at least 0.
    The prices minimise a convex function, which Newton steps with a line search solve exactly.
    """
    def summed(values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(column, values, len(alone)) for column in nodes.T)

    def factors(prices: np.ndarray) -> np.ndarray:
        return np.maximum(1 - prices[nodes].sum(axis=1), 0)

    def cost(prices: np.ndarray) -> float:
        return (size * prices ** 2).sum() / 2 + (alone * prices).sum() + (amounts * factors(prices) ** 2).sum() / 2

    size = np.maximum(alone, summed(amounts))
    prices = np.zeros(len(alone))
    for _ in range(MAX_STEPS):
        found = factors(prices)
        gap = size * prices + alone - summed(amounts * found)
        if np.abs(gap).max() <= 1e-6 + 1e-13 * size.max():
            break
        curve = np.diag(size)
        for a in nodes.T:
            for b in nodes.T:
                np.add.at(curve, (a, b), amounts * (found > 0))
        step = np.linalg.solve(curve, -gap)
        length = 1.0
        while length > 1e-9 and cost(prices + length * step) > cost(prices) + 1e-4 * length * (gap @ step):
            length /= 2
        prices = prices + length * step
    return factors(prices)


def _month_factors(month: pd.DataFrame) -> pd.DataFrame:
    """Factors of one month's cells (``level`` null) from their amounts and the forecasts of the nodes."""
    held = month["level"].isna()
    own = {tuple(key): value for *key, value in month.loc[~held, ["level", "property_name", "category_standard", "alone"]].itertuples(index=False)}
    cells = month[held]
    places: dict[tuple, int] = {}
    nodes = [[places.setdefault(key, len(places)) for key in (("property", p, None), ("category", None, c), ("group", None, None))]
             for p, c in zip(cells["property_name"], cells["category_standard"])]
    if not nodes:
        return cells[CELL].assign(factor=0.0)
    alone = np.array([own.get(key, 0.0) for key in places])
    return cells[CELL].assign(factor=cell_factors(cells["alone"].to_numpy(), np.array(nodes), alone))


def reconciled(series: DataFrame, above: DataFrame) -> DataFrame:
    """``alone``, ``plain_sum`` and ``predicted`` of every node and month.

    ``series`` holds the forecasts of the series (``predicted``, not negative), ``above`` those of the
    other nodes, keyed by ``NODE_KEYS``. Both are read several times; store them first. Nodes whose
    series all have a forecast of 0 get 0.
    """
    series = series.select(*SERIES_KEYS, "booking_date", F.col("predicted").alias("alone"))
    above = above.select(*NODE_KEYS, "booking_date", F.col("predicted").alias("alone"))
    cells = series.where("alone > 0").groupBy(*CELL).agg(F.sum("alone").alias("alone")).withColumn("level", F.lit(None).cast("string"))
    factors = cells.unionByName(above.select(*CELL, "alone", "level")).groupBy("booking_date").applyInPandas(
        _month_factors, "booking_date date, property_name string, category_standard string, factor double")
    changed = join_series(series, factors, CELL, "left").withColumn("predicted", F.col("alone") * F.coalesce("factor", F.lit(0.0)))
    out = _as_node(changed, "series", ["booking_date", "alone", F.col("alone").alias("plain_sum"), "predicted"])
    for level, keys in LEVELS.items():
        sums = changed.groupBy(*keys, "booking_date").agg(F.sum("alone").alias("plain_sum"), F.sum("predicted").alias("predicted"))
        node = _as_node(sums, level, ["booking_date", "plain_sum", "predicted"])
        own = above.where(F.col("level") == level)
        out = out.unionByName(join_series(node, own, [*NODE_KEYS, "booking_date"], "left").select(out.columns))
    return out
