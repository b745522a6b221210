"""Repair of negative values in date-ordered series vectors.

A negative value at position ``i`` of a vector ``v`` (length ``n``) is replaced by a
distance-weighted mean of a non-negative neighbour on each side. ``dl`` and ``dr`` are the
distances to the nearest non-negative value on the left and the right and ``J`` their
maximum. When a side has none, or ``J > min(i, n - 1 - i)``, the value stays. Otherwise the
neighbours are, by default, the farthest non-negative values within ``J`` on each side
(``farthest``), or the nearest ones (``nearest``), at distances ``da`` and ``db``:
``(a/(da+1) + b/(db+1)) / (1/(da+1) + 1/(db+1))``. Neighbours always come from the
original vector.

``repair_panel`` runs inside the JVM: window functions locate the neighbours and one array per
series holds the values. A weekly vector is bounded by the weeks of history plus the
forecast horizon, whatever the number of bookings. ``repair_vector`` repairs one vector that a
task already holds, as the model fan-out does with its predictions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FARTHEST = "farthest"
NEAREST = "nearest"


def repair_vector(values: np.ndarray) -> np.ndarray:
    """One vector in date order with its negative values repaired by the ``farthest`` rule."""
    negative = np.flatnonzero(values < 0)
    if not negative.size:
        return values
    n = values.size
    position = np.arange(n)
    before = np.maximum.accumulate(np.where(values >= 0, position, -1))
    after = np.minimum.accumulate(np.where(values >= 0, position, n)[::-1])[::-1]
    i = negative[(before[negative] >= 0) & (after[negative] < n)]
    reach = np.maximum(i - before[i], after[i] - i)
    inside = reach <= np.minimum(i, n - 1 - i)
    i, reach = i[inside], reach[inside]
    left, right = after[i - reach], before[i + reach]
    left_weight, right_weight = 1.0 / (i - left + 1), 1.0 / (right - i + 1)
    repaired = values.copy()
    repaired[i] = (values[left] * left_weight + values[right] * right_weight) / (left_weight + right_weight)
    return repaired


def repair_panel(panel: DataFrame, keys: list[str], order: list[str], value: str,
                 mode: str = FARTHEST) -> DataFrame:
    """Repair ``value`` within every group of ``keys``, ordered by the ``order`` columns.

    Returns one row per input row with ``position`` (0-based within the group), the
    ``order`` columns, ``value`` as double and ``repaired``.

    Window functions give every position the index of the nearest non-negative value at or
    before it (``prev``) and at or after it (``next``). For a negative value at ``i`` the
    nearest distances are ``dl = i - prev[i]`` and ``dr = next[i] - i``; with
    ``J = max(dl, dr)`` the farthest non-negative value within ``J`` on the left is at
    ``next[i - J]`` and on the right at ``prev[i + J]``. Each element then costs a few array
    lookups, whatever the distances.
    """
    if mode not in (FARTHEST, NEAREST):
        raise ValueError(f"unknown repair mode {mode!r}")
    ordered = Window.partitionBy(*keys).orderBy(*order)
    rows = panel.select(*keys, *order, F.col(value).cast("double").alias("_v")) \
        .withColumn("position", (F.row_number().over(ordered) - 1).cast("int"))
    by_pos = Window.partitionBy(*keys).orderBy("position")
    from_end = Window.partitionBy(*keys).orderBy(F.desc("position"))
    non_negative = F.when(F.col("_v") >= 0, F.col("position"))
    rows = (rows
            .withColumn("_prev", F.last(non_negative, ignorenulls=True).over(
                by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .withColumn("_next", F.last(non_negative, ignorenulls=True).over(
                from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    items = F.struct("position", *order, "_v", "_prev", "_next")
    vectors = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(items)).alias("_items"))

    def repair_at(item: Column) -> Column:
        n = F.size("_items")
        i, x = item["position"], item["_v"]
        dl, dr = i - item["_prev"], item["_next"] - i
        j = F.greatest(dl, dr)
        reachable = dl.isNotNull() & dr.isNotNull() & (j <= F.least(i, n - 1 - i))
        if mode == FARTHEST:
            left = F.get("_items", i - j)["_next"]
            right = F.get("_items", i + j)["_prev"]
        else:
            left, right = item["_prev"], item["_next"]
        a, b = F.get("_items", left)["_v"], F.get("_items", right)["_v"]
        wa, wb = F.lit(1.0) / (i - left + 1), F.lit(1.0) / (right - i + 1)
        mean = (a * wa + b * wb) / (wa + wb)
        fixed = F.when((x < 0) & reachable, mean).otherwise(x)
        return F.struct(*[item[c] for c in ["position", *order, "_v"]], fixed.alias("_r"))

    repaired = vectors.select(*keys, F.explode(F.transform("_items", repair_at)).alias("_z"))
    return repaired.select(*keys, F.col("_z.position").alias("position"),
                           *[F.col("_z")[c].alias(c) for c in order],
                           F.col("_z._v").alias(value), F.col("_z._r").alias("repaired"))


def repair_counts(repaired: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per group: negatives met, how many were replaced and how many stayed negative."""
    neg = F.col(value) < 0
    return repaired.groupBy(*keys).agg(
        F.count(F.when(neg, 1)).alias("negatives"),
        F.count(F.when(neg & (F.col("repaired") >= 0), 1)).alias("repaired"),
        F.count(F.when(neg & (F.col("repaired") < 0), 1)).alias("unrepaired"))
