"""Least squares from distributed sums against a dense solution; all rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.operators.regression import explained_variance, least_squares, predicted


def test_fit_equals_dense_solution(spark):
    rng = np.random.default_rng(2)
    level = rng.integers(0, 3, 300)
    x = np.column_stack([rng.normal(size=(300, 2)), np.eye(3)[level] * 2.5])  # indicators depend on each other
    y = 40 + x @ [3, -2, 1, 5, 0] + rng.normal(size=300)
    table = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, target double").repartition(5)
    weights = least_squares(table)
    held = [r.weight for r in weights.orderBy("position").collect()]
    dense = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]  # the smallest weights
    assert np.allclose(held[1:], dense) and np.isclose(held[0], y.mean() - x.mean(0) @ dense)
    found = table.withColumn("predicted", predicted(weights, F.col("features")))
    residual = np.array([r.target - r.predicted for r in found.collect()])
    assert np.isclose(explained_variance(found).first()[0], 1 - residual.var() / y.var())


def test_no_rows_and_no_variance(spark):
    table = spark.createDataFrame([([1.0], 5.0), ([2.0], 5.0)], "features array<double>, target double")
    with pytest.raises(ValueError):
        least_squares(table.where("false"))
    found = table.withColumn("predicted", predicted(least_squares(table), F.col("features")))
    assert [r.predicted for r in found.collect()] == [5.0, 5.0] and explained_variance(found).first()[0] is None
