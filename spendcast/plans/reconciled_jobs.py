"""Forecasts of all levels of the business that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcast.config import new_run_dir
from spendcast.operators import fanout, forecast
from spendcast.operators.reconcile import NODE_KEYS, node_weeks, reconciled
from spendcast.operators.series import restrict_to
from spendcast.plans.forecast_jobs import LINEAR_TREND, open_panels, run_forecast
from spendcast.schemas import SERIES_KEYS
from spendcast.sources import sinks


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve months of spend for series, categories, properties and the group, adding up at every level."""
    run = new_run_dir(spark, "reconciled_forecast")
    series = run_forecast(spark, data_dir, LINEAR_TREND, run).predictions
    panels = open_panels(spark, run)
    weeks = node_weeks(restrict_to(panels.weekly, series.select(*SERIES_KEYS).distinct()))
    raw = fanout.fan_out(forecast.model_input(weeks, NODE_KEYS), LINEAR_TREND, NODE_KEYS)
    repaired = forecast.repaired_predictions(fanout.successes(raw), NODE_KEYS)
    above = sinks.write_parquet(forecast.monthly_predictions(repaired, panels.cutoff, NODE_KEYS), f"{run}/nodes", "error")
    return sinks.write_parquet(reconciled(series, above), f"{run}/reconciled", "error")
