"""Feature jobs over the exam-score tables: fit, save, apply and inspect the preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import new_run_dir
from spendcast.operators.features import (
    STATS_SCHEMA, FeatureSpec, FittedPreprocessor, fit_statistics, numeric_medians,
    unseen_levels,
)
from spendcast.operators.regression import explained_variance, least_squares, predicted
from spendcast.sources import sinks
from spendcast.sources.tables import read_table

EXAM_FEATURES = FeatureSpec(
    numeric=["writing_score", "reading_score"],
    categorical=["gender", "race_ethnicity", "parental_level_of_education", "lunch",
                 "test_preparation_course"],
    target="math_score",
)
ID = "student_id"


class UnseenLevelError(ValueError):
    """A table to transform holds a categorical level the training table never shows."""


def save_statistics(stats: DataFrame, path: str) -> DataFrame:
    """Write the fitted statistics (replacing the folder) and return them read back."""
    stats.write.mode("overwrite").parquet(path)
    return load_statistics(stats.sparkSession, path)


def load_statistics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATS_SCHEMA).parquet(path)


def check_levels(train: DataFrame, table: DataFrame, spec: FeatureSpec) -> None:
    """Fail before any output is written when ``table`` holds an unseen level."""
    found = unseen_levels(train, table, spec.categorical).limit(5).collect()
    if found:
        listed = ", ".join(f"{r['column_name']}={r['level']}" for r in found)
        raise UnseenLevelError(f"levels unseen in training: {listed}")


def _check_saved_levels(pre: FittedPreprocessor, table: DataFrame) -> None:
    for c in pre.spec.categorical:
        known = pre.levels(c)
        bad = table.where(F.col(c).isNotNull() & ~F.col(c).isin(known)).select(c).limit(1) \
            .collect()
        if bad:
            raise UnseenLevelError(f"level unseen in training: {c}={bad[0][0]}")


def prepare_features(spark: SparkSession, data_dir: str, run_dir: str,
                     spec: FeatureSpec = EXAM_FEATURES) -> DataFrame:
    """Fit on the training table, save the statistics, transform both tables and write them."""
    train = read_table(spark, data_dir, "exam_train")
    test = read_table(spark, data_dir, "exam_test")
    check_levels(train, test, spec)
    stats = save_statistics(fit_statistics(train, spec), f"{run_dir}/statistics")
    pre = FittedPreprocessor.from_table(stats, spec)
    both = (pre.transform(train, ID).withColumn("split", F.lit("train"))
            .unionByName(pre.transform(test, ID).withColumn("split", F.lit("test"))))
    out = both.select("split", ID, "features", "target")
    return sinks.write_parquet(out, f"{run_dir}/features", "overwrite")


def prepare_exam_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared train and test feature arrays with their targets."""
    return prepare_features(spark, data_dir, new_run_dir(spark, "prepare_exam_features"))


def fit_exam_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted statistics of the training table, saved for reuse."""
    train = read_table(spark, data_dir, "exam_train")
    path = new_run_dir(spark, "fit_exam_preprocessor") + "/statistics"
    return save_statistics(fit_statistics(train, EXAM_FEATURES), path)


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the test table with statistics saved earlier, without refitting."""
    train = read_table(spark, data_dir, "exam_train")
    path = new_run_dir(spark, "apply_saved_preprocessor") + "/statistics"
    save_statistics(fit_statistics(train, EXAM_FEATURES), path)
    # A later run: only the saved statistics are read.
    pre = FittedPreprocessor.from_table(load_statistics(spark, path), EXAM_FEATURES)
    test = read_table(spark, data_dir, "exam_test")
    _check_saved_levels(pre, test)
    return pre.transform(test, ID)


def exam_feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of every position of the feature vector."""
    train = read_table(spark, data_dir, "exam_train")
    pre = FittedPreprocessor.from_table(fit_statistics(train, EXAM_FEATURES), EXAM_FEATURES)
    return spark.createDataFrame(pre.layout(), "position int, feature string")


def exam_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared feature matrix with one row per student, split and feature position."""
    run = new_run_dir(spark, "exam_features_long")
    wide = prepare_features(spark, data_dir, run)
    pre = FittedPreprocessor.from_table(load_statistics(spark, f"{run}/statistics"),
                                        EXAM_FEATURES)
    layout = pre.layout() + [(len(pre.layout()), EXAM_FEATURES.target)]
    names = F.broadcast(spark.createDataFrame(layout, "position int, feature string"))
    values = wide.select("split", ID, F.posexplode("features").alias("position", "value"))
    target = wide.select("split", ID, F.lit(len(layout) - 1).alias("position"),
                         F.col("target").alias("value"))
    long = values.unionByName(target).withColumn("position", F.col("position").cast("int"))
    return long.join(names, "position").select("split", ID, "position", "feature", "value")


def predict_math_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Math scores of the test students by a linear model of the prepared training features.

    The run folder keeps the preprocessing statistics, the model's weights, the predictions and the
    share of the test scores' variance that they explain.
    """
    run = new_run_dir(spark, "predict_math_scores")
    prepared = prepare_features(spark, data_dir, run)
    weights = sinks.write_parquet(least_squares(prepared.where("split = 'train'")), f"{run}/model", "error")
    scored = prepared.where("split = 'test'").select(
        ID, F.col("target").cast("int").alias("math_score"), predicted(weights, F.col("features")).alias("predicted"))
    scored = sinks.write_parquet(scored, f"{run}/predictions", "error")
    explained_variance(scored.withColumnRenamed("math_score", "target")).write.parquet(f"{run}/explained_variance")
    return scored


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the numeric features, for tables too large for an exact one."""
    train = read_table(spark, data_dir, "exam_train")
    return numeric_medians(train, EXAM_FEATURES.numeric, approximate=True)


def unseen_level_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-table levels that the training table never shows."""
    train = read_table(spark, data_dir, "exam_train")
    test = read_table(spark, data_dir, "exam_test")
    return unseen_levels(train, test, EXAM_FEATURES.categorical)
