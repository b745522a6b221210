"""Feature preprocessing fitted on a training table and applied to any table.

Numbers: a null takes the column's median; then the column is centred by its mean and
divided by its population standard deviation (1 when that is 0), both measured after
imputing. Categories: a null takes the most frequent level (ties: the smallest); each
level, in code-point order, gives an indicator divided by ``sqrt(p (1 - p))`` (1 when that
is 0), ``p`` being the level's share after imputing. The feature vector holds the numbers,
then the indicators; a level never seen in training is an error.

Fitted statistics form a small table ``(column_name, statistic, level, value, position)``
that can be saved and read back, so new data gets exactly the training-time encoding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

STATS_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("statistic", StringType()),
    StructField("level", StringType()),
    StructField("value", DoubleType()),
    StructField("position", IntegerType()),
])

MEDIAN_ACCURACY = 10_000


@dataclass
class FeatureSpec:
    numeric: list[str]
    categorical: list[str]
    target: str


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(column_name, level)`` of string columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"))
                      for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.level")


def numeric_medians(train: DataFrame, numeric: list[str], approximate: bool = False,
                    accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One row per numeric column with the median of its non-null values.

    The exact median averages the two middle values of an even count; the approximate
    one is a value of the column whose rank lies within ``1 / accuracy`` of the middle.
    """
    if approximate:
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                for c in numeric]
    else:
        aggs = [F.median(F.col(c).cast("double")).alias(c) for c in numeric]
    row = train.agg(*aggs)
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(c).cast("double").alias("median")) for c in numeric])
    return row.select(F.explode(stacked).alias("_m")).select("_m.column_name", "_m.median")


def fit_statistics(train: DataFrame, spec: FeatureSpec, approximate_median: bool = False
                   ) -> DataFrame:
    """The statistics table fitted on ``train``."""
    medians = {r["column_name"]: r["median"]
               for r in numeric_medians(train, spec.numeric, approximate_median).collect()}
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in spec.numeric]
    moments = train.agg(*[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(imputed)],
                        *[F.stddev_pop(x).alias(f"sd_{i}") for i, x in enumerate(imputed)])
    rows = []
    for i, c in enumerate(spec.numeric):
        sd = F.col(f"sd_{i}")
        rows += [
            _stat_row(c, "median", None, F.lit(medians[c]), None),
            _stat_row(c, "mean", None, F.col(f"mean_{i}"), None),
            _stat_row(c, "scale", None,
                      F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd), i),
        ]
    numeric_stats = moments.select(F.explode(F.array(*rows)).alias("_s")).select("_s.*")
    return numeric_stats.unionByName(_categorical_statistics(train, spec))


def _stat_row(column: str, statistic: str, level, value: Column, position) -> Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(statistic).alias("statistic"),
                    F.lit(level).cast("string").alias("level"),
                    value.cast("double").alias("value"),
                    F.lit(position).cast("int").alias("position"))


def _categorical_statistics(train: DataFrame, spec: FeatureSpec) -> DataFrame:
    order = F.create_map(*[x for i, c in enumerate(spec.categorical)
                           for x in (F.lit(c), F.lit(i))])
    counts = _stack(train, spec.categorical).groupBy("column_name", "level") \
        .agg(F.count(F.lit(1)).alias("n"))
    by_column = Window.partitionBy("column_name")
    counts = counts.withColumn("total", F.sum("n").over(by_column))
    mode_rank = F.row_number().over(by_column.orderBy(F.desc("n"), F.asc("level")))
    levels = counts.where(F.col("level").isNotNull())
    modes = levels.withColumn("_r", mode_rank).where("_r = 1") \
        .select("column_name", F.col("level").alias("mode"))
    nulls = counts.where(F.col("level").isNull()).select("column_name", F.col("n").alias("nulls"))
    shares = (levels.join(modes, "column_name").join(nulls, "column_name", "left")
              .withColumn("n_imp", F.col("n") + F.when(F.col("level") == F.col("mode"),
                                                       F.coalesce("nulls", F.lit(0)))
                          .otherwise(F.lit(0)))
              .withColumn("share", F.col("n_imp") / F.col("total")))
    # Positions follow the numbers: column order first, then levels in code-point order.
    sizes = levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("size")) \
        .withColumn("_order", order[F.col("column_name")])
    offsets = sizes.withColumn(
        "offset", F.lit(len(spec.numeric)) + F.coalesce(
            F.sum("size").over(Window.orderBy("_order").rowsBetween(Window.unboundedPreceding,
                                                                     -1)), F.lit(0)))
    ranked = shares.withColumn(
        "_k", F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1)
    placed = ranked.join(offsets.select("column_name", "offset"), "column_name") \
        .withColumn("position", (F.col("offset") + F.col("_k")).cast("int"))
    scale = F.sqrt(F.col("share") * (1 - F.col("share")))
    share_rows = placed.select("column_name", F.lit("share").alias("statistic"), "level",
                               F.col("share").alias("value"), "position")
    scale_rows = placed.select("column_name", F.lit("scale").alias("statistic"), "level",
                               F.when(scale == 0, F.lit(1.0)).otherwise(scale).alias("value"),
                               "position")
    mode_rows = modes.select("column_name", F.lit("mode").alias("statistic"),
                             F.col("mode").alias("level"), F.lit(None).cast("double").alias("value"),
                             F.lit(None).cast("int").alias("position"))
    return mode_rows.unionByName(share_rows).unionByName(scale_rows)


@dataclass
class FittedPreprocessor:
    """Statistics collected from the (small) statistics table, ready to build expressions."""

    spec: FeatureSpec
    medians: dict
    means: dict
    scales: dict            # (column, level or None) -> scale
    positions: dict         # (column, level or None) -> position
    modes: dict

    @classmethod
    def from_table(cls, stats: DataFrame, spec: FeatureSpec) -> "FittedPreprocessor":
        medians, means, scales, positions, modes = {}, {}, {}, {}, {}
        for r in stats.collect():
            key = (r["column_name"], r["level"])
            if r["statistic"] == "median":
                medians[r["column_name"]] = r["value"]
            elif r["statistic"] == "mean":
                means[r["column_name"]] = r["value"]
            elif r["statistic"] == "mode":
                modes[r["column_name"]] = r["level"]
            elif r["statistic"] == "scale":
                scales[key] = r["value"]
                positions[key] = r["position"]
        return cls(spec, medians, means, scales, positions, modes)

    def layout(self) -> list[tuple[int, str]]:
        """``(position, feature name)`` of every element of the feature vector."""
        names = []
        for (column, level), pos in self.positions.items():
            names.append((pos, column if level is None else f"{column}={level}"))
        return sorted(names)

    def levels(self, column: str) -> list[str]:
        return sorted((lvl for (c, lvl) in self.positions if c == column and lvl is not None),
                      key=lambda s: self.positions[(column, s)])

    def features(self) -> Column:
        """The feature array; a level unseen in training raises an error."""
        spec = self.spec
        elements: dict[int, Column] = {}
        for c in spec.numeric:
            x = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]))
            elements[self.positions[(c, None)]] = (x - F.lit(self.means[c])) \
                / F.lit(self.scales[(c, None)])
        for c in spec.categorical:
            known = self.levels(c)
            value = F.coalesce(F.col(c), F.lit(self.modes.get(c)))
            checked = F.when(value.isin(known), value).otherwise(
                F.raise_error(F.concat(F.lit(f"unseen level of {c}: "),
                                       F.coalesce(value, F.lit("null")))))
            for level in known:
                indicator = F.when(checked == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
                elements[self.positions[(c, level)]] = indicator / F.lit(self.scales[(c, level)])
        return F.array(*[elements[p] for p in sorted(elements)])

    def transform(self, df: DataFrame, id_col: str) -> DataFrame:
        return df.select(id_col, self.features().alias("features"),
                         F.col(self.spec.target).cast("double").alias("target"))


def unseen_levels(train: DataFrame, test: DataFrame, categorical: list[str]) -> DataFrame:
    """Non-null test levels that the training table never shows, with their row counts."""
    seen = _stack(train, categorical).where(F.col("level").isNotNull()).distinct()
    held = _stack(test, categorical).where(F.col("level").isNotNull()) \
        .groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    return held.join(seen, ["column_name", "level"], "left_anti")
