"""The exam feature jobs on a few made-up students, with results worked out by hand."""

import random

import pytest

from spendcast.plans import feature_jobs

SCHEMA = ("student_id long, gender string, race_ethnicity string, parental_level_of_education string, lunch string, "
          "test_preparation_course string, reading_score int, writing_score int, math_score int")


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/{name}.parquet")


def test_long_features_name_and_scale_every_position(spark, scratch):
    write(spark, scratch, "exam_train", [(1, "a", "x", "y", None, "z", 10, 1, 50), (2, "b", "x", "y", "full", "z", None, 3, 60)])
    write(spark, scratch, "exam_test", [(1, "b", None, "y", "full", "z", 20, 5, 70)])
    got = {}
    for r in feature_jobs.exam_features_long(spark, scratch).collect():
        got.setdefault((r.split, r.student_id), {})[r.position] = (r.feature, r.value)
    names = ["writing_score", "reading_score", "gender=a", "gender=b", "race_ethnicity=x",
             "parental_level_of_education=y", "lunch=full", "test_preparation_course=z", "math_score"]
    # writing: mean 2, deviation 1; reading: always 10; gender levels: deviation 0.5; the rest never varies
    want = {("train", 1): [-1, 0, 2, 0, 1, 1, 1, 1, 50], ("train", 2): [1, 0, 0, 2, 1, 1, 1, 1, 60],
            ("test", 1): [3, 10, 0, 2, 1, 1, 1, 1, 70]}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert [got[key][i][0] for i in range(9)] == names and len(got[key]) == 9
        assert [got[key][i][1] for i in range(9)] == pytest.approx(values)


def test_approximate_median_is_a_value_near_the_middle(spark, scratch):
    rng = random.Random(1)
    scores = [(rng.choice([None, 7, *range(100)]), int(rng.gammavariate(2, 10))) for _ in range(3001)]
    write(spark, scratch, "exam_train", [(i, "a", "x", "y", "f", "z", r, w, 1) for i, (r, w) in enumerate(scores)])
    medians = {r.column_name: r["median"] for r in feature_jobs.approx_median_impute(spark, scratch).collect()}
    assert medians.keys() == {"reading_score", "writing_score"}
    for column, name in enumerate(["reading_score", "writing_score"]):
        values = [s[column] for s in scores if s[column] is not None]
        most = 0.51 * len(values)
        assert medians[name] in values
        assert sum(v < medians[name] for v in values) <= most and sum(v > medians[name] for v in values) <= most
