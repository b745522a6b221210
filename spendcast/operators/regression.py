"""Least squares for feature tables of any length, from sums gathered in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = "position int, weight double"
INTERCEPT = -1


def product_sums(rows: DataFrame) -> np.ndarray:
    """Sum over ``rows`` (``features, target``) of the outer product of ``(1, *features, target)`` with itself.

    Every task adds up its own rows, so what moves depends on the number of features alone.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                wide = np.column_stack([np.ones(len(batch)), np.stack(batch["features"]), batch["target"]])
                total = total + wide.T @ wide
        if np.ndim(total):
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("features", "target").mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = [r["value"] for r in sorted(sums.collect(), key=lambda r: r["place"])]
    size = int(len(values) ** 0.5)
    return np.array(values).reshape(size, size)


def least_squares(rows: DataFrame) -> DataFrame:
    """Weights ``position, weight`` with the least squared error on ``rows``; the intercept is at -1.

    Of equally good fits it is the one with the least sum of squared weights, the intercept not
    counted. Raises ``ValueError`` for an empty table.
    """
    sums = product_sums(rows)
    if not sums.size:
        raise ValueError("no rows to fit")
    means = sums[0] / sums[0, 0]
    spread = sums / sums[0, 0] - np.outer(means, means)
    weights = np.linalg.pinv(spread[1:-1, 1:-1], rcond=1e-10, hermitian=True) @ spread[1:-1, -1]
    intercept = means[-1] - means[1:-1] @ weights
    return rows.sparkSession.createDataFrame([(INTERCEPT, float(intercept)), *enumerate(weights.tolist())], WEIGHTS)


def predicted(weights: DataFrame, features: Column) -> Column:
    """Value of a saved model for an array of features."""
    held = {r["position"]: r["weight"] for r in weights.collect()}
    terms = F.zip_with(features, F.array(*[F.lit(held[i]) for i in range(len(held) - 1)]), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(held[INTERCEPT]), lambda total, term: total + term)


def explained_variance(rows: DataFrame) -> DataFrame:
    """One row: share of the variance of ``target`` that ``predicted`` explains; null if it has none."""
    error = F.avg(F.pow(F.col("target") - F.col("predicted"), 2))
    return rows.agg((1 - F.try_divide(error, F.var_pop("target"))).alias("explained"), F.count(F.lit(1)).alias("rows"))
