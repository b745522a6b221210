"""Forecast jobs: per-series models fanned out over the selected weekly series.

A run writes the weekly panel and the raw model output once (both small: series times
weeks), so predictions, actuals and failures are derived from stored tables and no model is
fitted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import new_run_dir
from spendcast.functions.joins import lookup_join
from spendcast.functions.labels import series_label
from spendcast.operators import curate as cur
from spendcast.operators import fanout, forecast, resample, series
from spendcast.operators.models import MODELS, SeriesModel
from spendcast.operators.repair import FARTHEST, NEAREST, repair_counts, repair_panel
from spendcast.plans.curation_jobs import read_curated, write_curation
from spendcast.plans.series_jobs import monthly_active_spend
from spendcast.plans.stages import SpendStages
from spendcast.schemas import SERIES_KEYS
from spendcast.sources import sinks

TREND_SEASON = MODELS["trend_season"]
LINEAR_TREND = MODELS["linear_trend"]
WEEKLY_MEAN = MODELS["weekly_mean"]
# Models that a series can be forecast with; of equally good ones the first is used.
CANDIDATES = [TREND_SEASON, LINEAR_TREND, WEEKLY_MEAN]
EQUAL_ERRORS = 0.01
BACKTEST_MONTHS = 12


@dataclass
class SeriesPanels:
    """Stored inputs of a forecast run."""

    weekly: DataFrame
    cutoff: DataFrame
    flags: DataFrame


@dataclass
class ForecastResult:
    raw: DataFrame
    weekly_predictions: DataFrame
    predictions: DataFrame
    actuals: DataFrame
    failures: DataFrame

    def monthly(self) -> DataFrame:
        """Actual months up to the cutoff (``gross_amount``), then predicted ones (``predicted``)."""
        return self.actuals.select(*SERIES_KEYS, "booking_date", "gross_amount").unionByName(
            self.predictions.select(*SERIES_KEYS, "booking_date", "predicted"), allowMissingColumns=True)


def prepare_panels(spark: SparkSession, data_dir: str, run_dir: str,
                   bookings: DataFrame | None = None) -> SeriesPanels:
    """Curate (writing the curated table and quarantine), select, and store the weekly panel.

    ``bookings`` replaces the bookings of ``data_dir``, for example by those loaded up to a day.
    """
    curated_dir, _ = write_curation(SpendStages(spark, data_dir, bookings=bookings), run_dir)
    stages = SpendStages(spark, data_dir, curated=read_curated(spark, curated_dir))
    cutoff = sinks.write_parquet(stages.cutoff, f"{run_dir}/cutoff", "overwrite")
    flags = sinks.write_parquet(stages.flags, f"{run_dir}/eligibility", "overwrite")
    selected = series.restrict_to(stages.daily, series.selected_series(flags))
    weekly = sinks.write_parquet(resample.month_aligned_weekly(selected, cutoff), f"{run_dir}/weekly",
                                 "overwrite")
    return SeriesPanels(weekly, cutoff, flags)


def open_panels(spark: SparkSession, run_dir: str) -> SeriesPanels:
    """The panels that ``prepare_panels`` stored in ``run_dir``, without curating again."""
    return SeriesPanels(*[spark.read.parquet(f"{run_dir}/{name}")
                          for name in ("weekly", "cutoff", "eligibility")])


def store_fits(panels: SeriesPanels, models: SeriesModel | Sequence[SeriesModel], path: str) -> DataFrame:
    """Fit every series and store one row per series and model."""
    gathered = fanout.series_rows(forecast.model_input(panels.weekly), SERIES_KEYS)
    return sinks.write_parquet(fanout.fit_series(gathered, models), path, "overwrite")


def forecast_from_fits(fits: DataFrame, panels: SeriesPanels, with_model: bool = True) -> ForecastResult:
    """``forecast_from_raw`` of stored fits, which tell by themselves what was fitted and what failed."""
    return forecast_from_raw(fanout.predictions_of(fits), panels, with_model, fits)


def forecast_from_raw(raw: DataFrame, panels: SeriesPanels, with_model: bool = True,
                      fits: DataFrame | None = None) -> ForecastResult:
    """Repair, monthly roll-up and clamp of stored raw model output."""
    ok = fanout.successes(raw)
    fits = raw if fits is None else fits
    weekly_predictions = forecast.repaired_predictions(ok)
    predictions = forecast.monthly_predictions(weekly_predictions, panels.cutoff)
    if not with_model:
        predictions = predictions.drop("model")
    fitted = fanout.successes(fits).select(*SERIES_KEYS).distinct()
    actuals = forecast.monthly_actuals(panels.weekly, fitted, panels.cutoff)
    failed = fanout.failures(fits).select(series_label(*SERIES_KEYS).alias("series_id"),
                                         *SERIES_KEYS, "model", "error")
    return ForecastResult(raw, weekly_predictions, predictions, actuals, failed)


def run_forecast(spark: SparkSession, data_dir: str, model: SeriesModel, run_dir: str,
                 with_model: bool = True, failures_mode: str = "overwrite") -> ForecastResult:
    """The whole forecast job for one model; writes predictions, actuals and failures."""
    panels = prepare_panels(spark, data_dir, run_dir)
    result = forecast_from_fits(store_fits(panels, model, f"{run_dir}/raw_{model.name}"), panels, with_model)
    return ForecastResult(
        result.raw,
        result.weekly_predictions,
        sinks.write_parquet(result.predictions, f"{run_dir}/predictions", "overwrite"),
        sinks.write_parquet(result.actuals, f"{run_dir}/actuals", "overwrite"),
        sinks.write_parquet(result.failures, f"{run_dir}/failures", failures_mode))


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly non-negative forecasts per selected series (trend and seasonality)."""
    run = new_run_dir(spark, "forecast_monthly_spend")
    return run_forecast(spark, data_dir, TREND_SEASON, run, with_model=False).predictions


def forecast_monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actuals of the forecast series, rolled up from the weekly panel."""
    run = new_run_dir(spark, "forecast_monthly_actuals")
    return run_forecast(spark, data_dir, TREND_SEASON, run).actuals


def forecast_weekly_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly raw and repaired predictions of the trend and seasonality model."""
    run = new_run_dir(spark, "forecast_weekly_predictions")
    result = run_forecast(spark, data_dir, TREND_SEASON, run)
    return result.weekly_predictions.select(*SERIES_KEYS, "booking_date", "raw", "predicted")


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast job with a least-squares line per series."""
    run = new_run_dir(spark, "linear_trend_forecast")
    return run_forecast(spark, data_dir, LINEAR_TREND, run).predictions


def forecast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected series the least-squares model could not fit, with the model name."""
    run = new_run_dir(spark, "forecast_failures")
    return run_forecast(spark, data_dir, LINEAR_TREND, run, failures_mode="overwrite").failures


def series_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selected, unselected and failed series lists as text folders."""
    run = new_run_dir(spark, "series_manifests")
    result = run_forecast(spark, data_dir, LINEAR_TREND, run)
    flags = spark.read.parquet(f"{run}/eligibility")
    label = series_label(*SERIES_KEYS)
    lists = {
        "selected": flags.where("selected").select(label.alias("line")),
        "unselected": flags.where("unselected").select(label.alias("line")),
        "failed": result.failures.select(F.concat_ws(", ", "series_id", "model").alias("line")),
    }
    out = None
    for name, lines in lists.items():
        folder = f"{run}/manifests/{name}"
        sinks.write_text_lines(lines.distinct(), "line", folder, mode="overwrite")
        back = spark.read.schema("value string").text(folder) \
            .select(F.lit(name).alias("list"), F.col("value").alias("line"))
        out = back if out is None else out.unionByName(back)
    return out


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and series counts at each stage, as one report table.

    The booking counts come from one pass: each typed line is joined to the per-name
    summary of the active mapping, so a line adds its number of active mapping rows to
    ``joined_rows`` and, when its date is valid, its number of allowed rows to
    ``curated_rows``. Series counts come from the stored daily table and weekly panel.
    """
    stages = SpendStages(spark, data_dir)
    i = stages.inputs
    summary = cur.mapping_name_summary(stages.active_mapping, i.categories) \
        .withColumnRenamed("item_name", "_map_item_name")
    lines = lookup_join(stages.typed, summary, "item_name", "_map_item_name", "left",
                        i.item_mapping.count())
    ok = F.col("date_status") == "ok"
    booking_counts = lines.agg(
        F.count(F.lit(1)).alias("raw_bookings"),
        F.count(F.when(~ok, 1)).alias("bad_date_rows"),
        F.coalesce(F.sum("n_active"), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(ok, F.col("n_allowed"))), F.lit(0)).alias("curated_rows"))
    mapping_counts = i.item_mapping.agg(F.count(F.lit(1)).alias("raw_mapping")) \
        .crossJoin(stages.active_mapping.agg(F.count(F.lit(1)).alias("active_mapping")))
    weekly_ok = stages.weekly_with_dates(2)
    failed = series.join_series(stages.selected, weekly_ok, SERIES_KEYS, "left_anti")
    series_counts = (
        stages.daily.select(*SERIES_KEYS).distinct().agg(F.count(F.lit(1)).alias("series"))
        .crossJoin(stages.flags.agg(
            F.count(F.when(F.col("selected"), 1)).alias("selected_series"),
            F.count(F.when(F.col("unselected"), 1)).alias("unselected_series")))
        .crossJoin(weekly_ok.agg(F.count(F.lit(1)).alias("forecast_series")))
        .crossJoin(failed.agg(F.count(F.lit(1)).alias("failed_series"))))
    wide = booking_counts.crossJoin(mapping_counts).crossJoin(series_counts)
    names = ["raw_bookings", "bad_date_rows", "raw_mapping", "active_mapping", "joined_rows",
             "curated_rows", "series", "selected_series", "unselected_series",
             "forecast_series", "failed_series"]
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value"))
                      for n in names])
    return wide.select(F.explode(pairs).alias("_m")).select("_m.metric", "_m.value")


def multi_model_forecast_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly predictions of two models over the same series, all rows kept."""
    run = new_run_dir(spark, "multi_model_forecast_union")
    panels = prepare_panels(spark, data_dir, run)
    fits = store_fits(panels, [LINEAR_TREND, WEEKLY_MEAN], f"{run}/raw")
    return sinks.write_parquet(forecast_from_fits(fits, panels).predictions, f"{run}/predictions", "overwrite")


def _rollup(predictions: DataFrame, key: str) -> DataFrame:
    return (predictions.groupBy(key, "booking_date")
            .agg(F.sum("predicted").alias("predicted"), F.count(F.lit(1)).alias("series")))


def property_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend per property and month, summed over its series."""
    return _rollup(linear_trend_forecast(spark, data_dir), "property_name")


def category_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend per standard category and month, summed over its series."""
    return _rollup(linear_trend_forecast(spark, data_dir), "category_standard")


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekly dates and the next 52 Sundays of every weekly series."""
    return forecast.forecast_calendar(SpendStages(spark, data_dir).weekly)


def _weekly_repair(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    weekly = SpendStages(spark, data_dir).weekly
    rep = repair_panel(weekly, SERIES_KEYS, ["booking_date", "source_month"], "gross_amount",
                       mode)
    return rep.select(*SERIES_KEYS, "position", "booking_date",
                      F.col("gross_amount").alias("value"), "repaired")


def repair_negative_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative weekly amounts replaced by the farthest-in-reach weighted neighbours."""
    return _weekly_repair(spark, data_dir, FARTHEST)


def repair_negative_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative weekly amounts replaced by the nearest weighted neighbours."""
    return _weekly_repair(spark, data_dir, NEAREST)


def negative_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: negatives met, replaced and left by the weekly repair."""
    return repair_counts(_weekly_repair(spark, data_dir, FARTHEST), SERIES_KEYS)


def align_weekly_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly actuals next to the repaired least-squares predictions of every forecast date."""
    run = new_run_dir(spark, "align_weekly_to_forecast")
    result = run_forecast(spark, data_dir, LINEAR_TREND, run)
    weekly = spark.read.parquet(f"{run}/weekly")
    preds = result.weekly_predictions.select(*SERIES_KEYS, "booking_date", "predicted")
    return forecast.align_weekly(weekly, preds)


def forecast_model_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted slope, offset, changepoint deltas and yearly Fourier terms of every series."""
    weekly = SpendStages(spark, data_dir).weekly
    comps = fanout.fit_components(weekly, TREND_SEASON)
    return comps.select(series_label(*SERIES_KEYS).alias("series_id"), *SERIES_KEYS, "model",
                        "component", "component_date", "fourier_order", "value", "error")


def hold_out(spark: SparkSession, data_dir: str, run_dir: str, months: int = BACKTEST_MONTHS
             ) -> tuple[SeriesPanels, DataFrame]:
    """The panels as they were ``months`` before the cutoff, and the spend of the months since.

    Series are selected, and weeks built, from the bookings of that time only. The spend is
    one row per series and month with bookings: ``booking_date`` (the month's last day), ``actual``.
    """
    daily = SpendStages(spark, data_dir).daily
    day = F.last_day(F.add_months("cutoff", -months))
    cutoff = sinks.write_parquet(series.spend_cutoff(daily).select(day.alias("cutoff")),
                                 f"{run_dir}/cutoff", "overwrite")
    last = F.lit((cutoff.first() or [None])[0]).cast("date")
    past = daily.where(F.col("booking_date") <= last)
    flags = sinks.write_parquet(series.eligibility(series.activity_profile(past)),
                                f"{run_dir}/eligibility", "overwrite")
    selected = series.restrict_to(past, series.selected_series(flags))
    weekly = sinks.write_parquet(resample.month_aligned_weekly(selected, cutoff),
                                 f"{run_dir}/weekly", "overwrite")
    actual = (daily.where(F.col("booking_date") > last)
              .groupBy(*SERIES_KEYS, F.last_day("booking_date").alias("booking_date"))
              .agg(F.sum("gross_amount").cast("double").alias("actual")))
    return SeriesPanels(weekly, cutoff, flags), actual


def backtest(history: SeriesPanels, actual: DataFrame, models: list[SeriesModel],
             months: int = BACKTEST_MONTHS) -> DataFrame:
    """Fit on ``history`` and score the ``months`` after its cutoff against ``actual``.

    One row per series, model and month: actual spend (0 in months without any), the clamped
    monthly prediction and the absolute error.
    """
    end = F.broadcast(history.cutoff.select(F.last_day(F.add_months("cutoff", months)).alias("_end")))
    raw = fanout.fan_out(forecast.model_input(history.weekly), models)
    preds = forecast.monthly_predictions(
        forecast.repaired_predictions(fanout.successes(raw)), history.cutoff)
    preds = preds.crossJoin(end).where(F.col("booking_date") <= F.col("_end")).drop("_end")
    joined = series.join_series(preds, actual, SERIES_KEYS + ["booking_date"], "left")
    scored = joined.withColumn("actual", F.coalesce("actual", F.lit(0.0)))
    return scored.withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual")))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every model over the last year, fitted on what was booked before it."""
    run = new_run_dir(spark, "forecast_backtest")
    history, actual = hold_out(spark, data_dir, f"{run}/history")
    scored = backtest(history, actual, CANDIDATES)
    return sinks.write_parquet(scored, f"{run}/backtest", "overwrite")


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly forecasts per series by the model that did best on its held-out year.

    Errors at most ``EQUAL_ERRORS`` above the least count as equal, and the first of
    ``CANDIDATES`` wins. A model without an error comes after all that have one. Only models
    that fit the whole history take part. The forecast table names the model of each series.
    """
    run = new_run_dir(spark, "best_model_forecast")
    names = [m.name for m in CANDIDATES]
    errors = (forecast_backtest(spark, data_dir).groupBy(*SERIES_KEYS).pivot("model", names)
              .agg(F.sum("abs_error")).withColumnsRenamed({n: f"{n}_error" for n in names}))
    panels = prepare_panels(spark, data_dir, run)
    fitted = forecast_from_fits(store_fits(panels, CANDIDATES, f"{run}/raw"), panels).predictions
    months = (fitted.groupBy(*SERIES_KEYS, "booking_date").pivot("model", names)
              .agg(F.first("predicted")))
    joined = series.join_series(months, errors, SERIES_KEYS, "left")
    error = {n: F.when(F.col(n).isNotNull(), F.col(f"{n}_error")) for n in names}
    least = F.least(*error.values())
    close = [F.when(error[n] <= least + EQUAL_ERRORS, F.lit(n)) for n in names]
    possible = [F.when(F.col(n).isNotNull(), F.lit(n)) for n in names]
    chosen = joined.withColumn("model", F.coalesce(*close, *possible))
    predicted = F.coalesce(*[F.when(F.col("model") == n, F.col(n)) for n in names])
    out = chosen.select(*SERIES_KEYS, "booking_date", *[f"{n}_error" for n in names], "model",
                        predicted.alias("predicted"))
    return sinks.write_parquet(out, f"{run}/best_model", "overwrite")


def backtest_summary(scored: DataFrame) -> DataFrame:
    """Per model: mean absolute error and weighted absolute percentage error."""
    return scored.groupBy("model").agg(
        F.avg("abs_error").alias("mae"),
        (F.sum("abs_error") / F.sum(F.abs("actual"))).alias("wape"),
        F.count(F.lit(1)).alias("scored_months"))


def forecast_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of each model, for choosing between them."""
    return backtest_summary(forecast_backtest(spark, data_dir))


def months_after(day: date) -> pd.DatetimeIndex:
    """Last days of the twelve months after the month that ends on ``day``."""
    return pd.DatetimeIndex([pd.Timestamp(day) + pd.offsets.MonthEnd(i) for i in range(1, 13)])


def last_year(series: pd.DataFrame, cutoff: date) -> pd.Series:
    """The amounts of the twelve months up to the cutoff, a year later."""
    if len(series) < 12:
        raise ValueError("series has fewer than twelve months")
    months = months_after(cutoff)
    amounts = series.set_index("booking_date")["gross_amount"]
    return pd.Series(amounts.reindex([m - pd.offsets.MonthEnd(12) for m in months]).to_numpy(), months)


def recent_mean(series: pd.DataFrame) -> pd.Series:
    """The mean of the last twelve monthly amounts, for the twelve months after the last."""
    return pd.Series(series["gross_amount"].tail(12).mean(), months_after(series["booking_date"].iloc[-1]))


def custom_function_forecast(spark: SparkSession, data_dir: str,
                             functions: Sequence[Callable] = (last_year, recent_mean)) -> DataFrame:
    """Non-negative monthly forecasts by plain functions; see ``fanout.fan_out_functions``.

    Writes the forecasts, and which function failed on which series with what error.
    """
    run = new_run_dir(spark, "custom_function_forecast")
    monthly = monthly_active_spend(spark, data_dir)
    # every selected series reaches the cutoff month
    cutoff = monthly.agg(F.max("booking_date")).first()[0]
    raw = sinks.write_parquet(fanout.fan_out_functions(monthly, list(functions), cutoff), f"{run}/raw", "overwrite")
    sinks.write_parquet(fanout.failures(raw), f"{run}/failures", "overwrite")
    predictions = fanout.successes(raw).select(*SERIES_KEYS, "booking_date", "model",
                                               F.greatest("raw", F.lit(0.0)).alias("predicted"))
    return sinks.write_parquet(predictions, f"{run}/predictions", "overwrite")
