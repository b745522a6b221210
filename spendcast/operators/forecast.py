"""Forecast calendar, model input, repair of predictions, and monthly roll-ups.

The forecast of a series covers its distinct weekly dates and the next 52 Sundays. Raw
model values are repaired for negatives in date order, future values are summed by
calendar month and a negative or missing monthly sum becomes 0. Actuals are the weekly
amounts summed by the month of their weekly date, up to the cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.joins import bounded_tasks, join_large
from spendcast.functions.labels import series_label
from spendcast.operators.series import money_sum, restrict_to
from spendcast.schemas import SERIES_KEYS

HORIZON_WEEKS = 52


def forecast_calendar(weekly: DataFrame, keys: list[str] = SERIES_KEYS,
                      horizon: int = HORIZON_WEEKS) -> DataFrame:
    """Distinct weekly dates (step 0) and the ``horizon`` Sundays after the last (1..horizon)."""
    history = weekly.select(*keys, "booking_date").distinct().withColumn("step", F.lit(0))
    last = weekly.groupBy(*keys).agg(F.max("booking_date").alias("_last"))
    future = (last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
                          .alias("step"))
              .select(*keys, F.date_add("_last", F.col("step") * 7).alias("booking_date"),
                      "step"))
    return history.unionByName(future).withColumn("step", F.col("step").cast("int"))


def model_input(weekly: DataFrame, keys: list[str] = SERIES_KEYS,
                horizon: int = HORIZON_WEEKS) -> DataFrame:
    """History rows with their amounts (step 0) plus future calendar rows (amount null)."""
    history = weekly.select(*keys, "booking_date",
                            F.col("gross_amount").cast("double").alias("gross_amount"),
                            F.lit(0).alias("step"))
    future = (forecast_calendar(weekly, keys, horizon).where(F.col("step") > 0)
              .select(*keys, "booking_date", F.lit(None).cast("double").alias("gross_amount"),
                      "step"))
    return history.unionByName(future)


def repaired_predictions(raw: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Weekly predictions with ``raw`` (model value) and ``predicted`` (as the fan-out repaired it)."""
    return raw.select(*keys, "model", "booking_date", "raw", F.coalesce("repaired", "raw").alias("predicted"))


def monthly_predictions(weekly_predictions: DataFrame, cutoff: DataFrame,
                        keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Future weekly predictions summed per calendar month after the cutoff, clamped at 0."""
    future = (weekly_predictions.crossJoin(F.broadcast(cutoff.select("cutoff")))
              .where(F.col("booking_date") > F.col("cutoff")))
    monthly = future.groupBy(*keys, "model", F.last_day("booking_date").alias("month")) \
        .agg(F.sum("predicted").alias("_sum"))
    clamped = F.greatest(F.lit(0.0), F.coalesce(F.nanvl("_sum", F.lit(0.0)), F.lit(0.0)))
    return monthly.select(series_label(*keys).alias("series_id"), *keys,
                          F.col("month").alias("booking_date"), clamped.alias("predicted"),
                          "model")


def monthly_actuals(weekly: DataFrame, fitted: DataFrame, cutoff: DataFrame,
                    keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Weekly amounts of the fitted series summed by the month of their weekly date."""
    rows = weekly.repartition(bounded_tasks(weekly), *keys).crossJoin(F.broadcast(cutoff.select("cutoff"))) \
        .where(F.col("booking_date") <= F.col("cutoff"))
    months = (rows.groupBy(*keys, F.last_day("booking_date").alias("booking_date"))
              .agg(money_sum().alias("gross_amount")))
    return (restrict_to(months, fitted.select(*keys).distinct(), keys)
            .select(series_label(*keys).alias("series_id"), *keys, "booking_date",
                    "gross_amount"))


def align_weekly(weekly: DataFrame, predictions: DataFrame, keys: list[str] = SERIES_KEYS
                 ) -> DataFrame:
    """Every prediction row matched with every weekly row of its series and date.

    A date held twice in the weekly panel gives two rows; a future date gives one row with
    a null amount.
    """
    dated = [*keys, "booking_date"]
    joined = join_large(predictions, weekly.select(*dated, "gross_amount"), dated, "left")
    return joined.select(*dated, "gross_amount", "predicted")
