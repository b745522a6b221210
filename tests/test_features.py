import math

import pytest

from spendcast.operators.features import (FeatureSpec, FittedPreprocessor, fit_statistics,
                                          unseen_levels)

SCHEMA = "student_id long, score int, colour string, target int"
SPEC = FeatureSpec(numeric=["score"], categorical=["colour"], target="target")


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_median_mean_scale_and_one_hot(spark):
    train = frame(spark, [(1, 1, "b", 5), (2, 2, "a", 6), (3, 3, "b", 7), (4, 10, "a", 8),
                          (5, None, None, 9)])
    stats = {(r.column_name, r.statistic, r.level): (r.value, r.position)
             for r in fit_statistics(train, SPEC).collect()}
    assert stats[("score", "median", None)][0] == 2.5
    assert stats[("score", "mean", None)][0] == pytest.approx(3.7)
    assert stats[("score", "scale", None)] == (pytest.approx(math.sqrt(10.36)), 0)
    assert stats[("colour", "mode", "a")][0] is None
    assert stats[("colour", "share", "a")] == (pytest.approx(0.6), 1)
    assert stats[("colour", "share", "b")] == (pytest.approx(0.4), 2)
    pre = FittedPreprocessor.from_table(fit_statistics(train, SPEC), SPEC)
    out = {r.student_id: r.features for r in pre.transform(train, "student_id").collect()}
    assert out[5][0] == pytest.approx((2.5 - 3.7) / math.sqrt(10.36))
    assert out[5][1] == pytest.approx(1 / math.sqrt(0.24)) and out[5][2] == 0.0
    assert pre.layout() == [(0, "score"), (1, "colour=a"), (2, "colour=b")]


def test_constant_column_scales_by_one(spark):
    train = frame(spark, [(1, 4, "x", 1), (2, 4, "x", 2)])
    pre = FittedPreprocessor.from_table(fit_statistics(train, SPEC), SPEC)
    assert [r.features for r in pre.transform(train, "student_id").collect()] == \
        [[0.0, 1.0], [0.0, 1.0]]


def test_saved_statistics_give_the_same_encoding(spark, scratch):
    train = frame(spark, [(1, 1, "b", 5), (2, 2, "a", 6), (3, None, "b", 7)])
    test = frame(spark, [(9, None, None, 1), (10, 7, "a", 2)])
    stats = fit_statistics(train, SPEC)
    stats.write.parquet(scratch + "/stats")
    fresh = FittedPreprocessor.from_table(stats, SPEC).transform(test, "student_id").collect()
    saved = FittedPreprocessor.from_table(spark.read.parquet(scratch + "/stats"), SPEC) \
        .transform(test, "student_id").collect()
    assert fresh == saved


def test_unseen_level_is_reported_and_fails_the_transform(spark):
    train = frame(spark, [(1, 1, "a", 5), (2, 2, "b", 6)])
    test = frame(spark, [(3, 1, "c", 5), (4, 1, "c", 5), (5, 1, None, 1), (6, 1, "A", 1)])
    found = {(r.level, r.rows) for r in unseen_levels(train, test, ["colour"]).collect()}
    assert found == {("c", 2), ("A", 1)}
    pre = FittedPreprocessor.from_table(fit_statistics(train, SPEC), SPEC)
    with pytest.raises(Exception, match="unseen level"):
        pre.transform(test, "student_id").collect()
