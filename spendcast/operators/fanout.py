"""Fan-out of per-series models over every series, with failures isolated per series.

The input is a long panel of the weekly history rows (``step`` 0) and the future calendar
rows (``step`` 1 to 52) of each series. Every series is gathered into one row of arrays, and
Python workers take these rows in batches, so a series costs little beyond its fit. A series is
bounded by its weeks of history, not by its number of bookings, because the panel is
aggregated to weeks before the fan-out.

Every series yields either prediction rows (``error`` null) or exactly one failure row
(``booking_date`` and ``raw`` null, ``error`` set); no failure stops the run. The predictions of a
series are repaired for negatives where they are made, so they need not be gathered again.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, IntegerType, StringType, StructField, StructType

from spendcast.operators.models import SeriesModel, to_days
from spendcast.operators.repair import repair_vector
from spendcast.schemas import SERIES_KEYS

ERROR_LIMIT = 300
# Series whose predictions are handed back to Spark at once.
SERIES_PER_FRAME = 500


def output_schema(keys: list[str]) -> StructType:
    return StructType([StructField(k, StringType()) for k in keys] + [
        StructField("model", StringType()),
        StructField("booking_date", DateType()),
        StructField("raw", DoubleType()),
        StructField("error", StringType()),
    ])


def predictions_schema(keys: list[str]) -> StructType:
    """Columns of ``fan_out``: ``repaired`` is null where the repair leaves ``raw`` as it is."""
    fields = output_schema(keys).fields
    return StructType([*fields[:-1], StructField("repaired", DoubleType()), fields[-1]])


def components_schema(keys: list[str]) -> StructType:
    return StructType([StructField(k, StringType()) for k in keys] + [
        StructField("model", StringType()),
        StructField("component", StringType()),
        StructField("component_date", DateType()),
        StructField("fourier_order", IntegerType()),
        StructField("value", DoubleType()),
        StructField("error", StringType()),
    ])


def fitting_tasks(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def series_rows(panel: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series: ``days``, ``amounts`` and ``steps`` of its rows, by date.

    Fits cost far more time than their few bytes suggest, so the series are dealt over a fixed
    number of tasks, which adaptive execution does not merge.
    """
    point = F.struct(F.unix_date("booking_date").alias("day"), F.col("gross_amount").cast("double").alias("amount"), "step")
    gathered = panel.repartition(fitting_tasks(panel.sparkSession), *keys).groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("points"))
    return gathered.select(*keys, F.col("points.day").alias("days"), F.col("points.amount").alias("amounts"),
                           F.col("points.step").alias("steps"))


def _error_text(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"[:ERROR_LIMIT]


def _predicted(model: SeriesModel, days: np.ndarray, amounts: np.ndarray, steps: np.ndarray) -> tuple:
    """Dates, values, repaired values and error of one series; either the first three or the last is None."""
    try:
        history, predict_days = steps == 0, np.unique(days)
        days, amounts = days[history], amounts[history]
        values = np.asarray(model.predict(days.astype(float), amounts.astype(float), predict_days.astype(float)), dtype=float)
        if values.shape != predict_days.shape or not np.all(np.isfinite(values)):
            raise ValueError("model returned missing or non-finite predictions")
        return predict_days, values, repair_vector(values), None
    except Exception as exc:  # recorded per series; the other series continue
        return None, None, None, _error_text(exc)


def fits_schema(keys: list[str]) -> StructType:
    names = [StructField(k, StringType()) for k in [*keys, "model"]]
    return StructType([*names, StructField("day", ArrayType(IntegerType())), StructField("raw", ArrayType(DoubleType())),
                       StructField("repaired", ArrayType(DoubleType())), StructField("error", StringType())])


def fit_series(gathered: DataFrame, models: SeriesModel | Sequence[SeriesModel], keys: list[str] = SERIES_KEYS
               ) -> DataFrame:
    """One row per series of ``series_rows`` and model: arrays of its predictions by day, or its ``error``.

    In this form the predictions take little room; ``predictions_of`` gives one row for each.
    """
    models = [models] if isinstance(models, SeriesModel) else list(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), SERIES_PER_FRAME):
                part = batch.iloc[first:first + SERIES_PER_FRAME]
                for model in models:
                    found = [_predicted(model, *arrays) for arrays in zip(part["days"], part["amounts"], part["steps"])]
                    out = part[keys].assign(model=model.name)
                    for i, name in enumerate(("day", "raw", "repaired", "error")):
                        out[name] = pd.Series([f[i] for f in found], index=out.index, dtype=object)
                    yield out

    return gathered.mapInPandas(run, fits_schema(keys))


def predictions_of(fits: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """The rows of ``fit_series`` as one row per prediction, or one failure row."""
    return fits.select(*keys, "model", "error", F.explode_outer(F.arrays_zip("day", "raw", "repaired")).alias("_p")).select(
        *keys, "model", F.date_from_unix_date("_p.day").alias("booking_date"), F.col("_p.raw").alias("raw"),
        F.nullif("_p.repaired", "_p.raw").alias("repaired"), "error")


def fan_out(panel: DataFrame, models: SeriesModel | Sequence[SeriesModel], keys: list[str] = SERIES_KEYS
            ) -> DataFrame:
    """Predictions of each model at every calendar date of every series, or a failure row."""
    return predictions_of(fit_series(series_rows(panel, keys), models, keys), keys)


def fan_out_functions(panel: DataFrame, functions: list[Callable], cutoff: date | None,
                      keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Predictions of plain functions for every series, or a failure row for each that fails.

    A function gets the rows of one series as a pandas frame, ordered by ``booking_date`` and
    with ``gross_amount`` as float, and returns a pandas series of predictions by date. One
    with a parameter named ``cutoff`` also gets that date. ``model`` is the function's name.
    """
    schema = output_schema(keys)
    known = [(f, {"cutoff": cutoff} if "cutoff" in inspect.signature(f).parameters else {})
             for f in functions]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values("booking_date", ignore_index=True)
        rows["booking_date"] = pd.to_datetime(rows["booking_date"])
        rows["gross_amount"] = rows["gross_amount"].astype(float)
        parts = []
        for function, extra in known:
            try:
                found = function(rows.copy(), **extra)
                values = found.to_numpy(dtype=float)
                if not np.all(np.isfinite(values)):
                    raise ValueError("function returned missing or non-finite predictions")
                part = pd.DataFrame({"booking_date": pd.to_datetime(found.index).date, "raw": values,
                                     "error": None})
            except Exception as exc:  # recorded per series and function; the others continue
                part = pd.DataFrame({"booking_date": [None], "raw": [None], "error": [_error_text(exc)]})
            parts.append(part.assign(model=function.__name__))
        out = pd.concat([p.astype(object) for p in parts], ignore_index=True)
        out["raw"] = out["raw"].astype(float)
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[f.name for f in schema.fields]]

    return panel.groupBy(*keys).applyInPandas(run, schema)


def fit_components(history: DataFrame, model: SeriesModel, keys: list[str] = SERIES_KEYS
                   ) -> DataFrame:
    """The fitted terms of ``model`` per series in long form, or one failure row."""
    schema = components_schema(keys)
    name = model.name

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = {k: pdf[k].iloc[0] for k in keys}
        try:
            days = to_days(pd.to_datetime(pdf["booking_date"]).values.astype("datetime64[D]"))
            rows = model.components(days, pdf["gross_amount"].astype(float).to_numpy())
            out = pd.DataFrame(rows, columns=["component", "_day", "fourier_order", "value"])
            out["component_date"] = [None if d is None or pd.isna(d) else
                                     (np.datetime64("1970-01-01") + np.timedelta64(int(d), "D"))
                                     .astype("datetime64[D]").astype(object) for d in out["_day"]]
            out["fourier_order"] = out["fourier_order"].astype("Int32")
            out["error"] = None
        except Exception as exc:  # recorded per series; the other series continue
            out = pd.DataFrame({"component": [None], "component_date": [None],
                                "fourier_order": pd.array([None], dtype="Int32"),
                                "value": [None], "error": [_error_text(exc)]})
        out["model"] = name
        for k in keys:
            out[k] = ids[k]
        return out[[f.name for f in schema.fields]]

    return history.groupBy(*keys).applyInPandas(run, schema)


def successes(fanned: DataFrame) -> DataFrame:
    return fanned.where(F.col("error").isNull()).drop("error")


def failures(fanned: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    return fanned.where(F.col("error").isNotNull()).select(*keys, "model", "error")
