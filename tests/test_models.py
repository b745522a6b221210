import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendcast.operators import fanout, forecast
from spendcast.operators.models import LinearTrendModel, TrendSeasonModel, WeeklyMeanModel
from spendcast.schemas import SERIES_KEYS


def sundays(n, start=dt.date(2020, 1, 5)):
    return np.array([np.datetime64(start) + np.timedelta64(7 * i, "D") for i in range(n)])


def days_of(dates):
    return dates.astype("datetime64[D]").astype(np.int64).astype(float)


def test_trend_season_recovers_trend_slope_change_and_season():
    dates = sundays(208)
    t = days_of(dates)
    rng = np.random.default_rng(7)
    trend = 100 + 0.05 * (t - t[0]) + np.where(t > t[120], 0.15 * (t - t[120]), 0.0)
    season = 20 * np.sin(2 * np.pi * t / 365.25)
    y = trend + season + rng.normal(0, 1.0, t.size)
    model = TrendSeasonModel()
    future = days_of(sundays(52, start=dt.date(2024, 1, 7)))
    fit_values = model.predict(t, y, t)
    assert np.sqrt(np.mean((fit_values - (trend + season)) ** 2)) < 3.0
    truth = 100 + 0.05 * (future - t[0]) + 0.15 * (future - t[120]) \
        + 20 * np.sin(2 * np.pi * future / 365.25)
    assert np.mean(np.abs(model.predict(t, y, future) - truth)) / np.mean(truth) < 0.05


def test_trend_season_short_history_has_no_season_and_constant_is_constant():
    dates = sundays(30)
    t = days_of(dates)
    fit = TrendSeasonModel().fit(t, 5 + 0.1 * (t - t[0]))
    assert fit.yearly_order == 0
    pred = TrendSeasonModel().predict(t, np.full(t.size, 42.0), t[:3])
    assert np.allclose(pred, 42.0)


def test_models_need_two_dates():
    t = days_of(sundays(1))
    for model in (TrendSeasonModel(), LinearTrendModel(), WeeklyMeanModel()):
        with pytest.raises(ValueError):
            model.predict(np.repeat(t, 2), np.array([1.0, 2.0]), t)


def test_linear_model_is_least_squares_line():
    t = days_of(sundays(10))
    y = 3.0 + 0.5 * t
    assert np.allclose(LinearTrendModel().predict(t, y, t + 7), 3.0 + 0.5 * (t + 7))


def test_fan_out_isolates_a_failing_series(spark):
    rows = []
    for i, d in enumerate(pd.date_range("2024-01-07", periods=8, freq="7D")):
        rows.append(("H", "K", "C", "good", d.date(), float(i)))
    rows.append(("H", "K", "C", "single", dt.date(2024, 1, 7), 5.0))
    rows.append((None, "K", "C", "good", dt.date(2024, 1, 7), 1.0))
    rows.append((None, "K", "C", "good", dt.date(2024, 1, 14), 3.0))
    weekly = spark.createDataFrame(rows, "property_name string, cost_center_name string, "
                                   "category_standard string, item_name_standard string, "
                                   "booking_date date, gross_amount double")
    raw = fanout.fan_out(forecast.model_input(weekly), LinearTrendModel())
    failed = fanout.failures(raw).collect()
    assert [(r.item_name_standard, r.model) for r in failed] == [("single", "linear_trend")]
    ok = fanout.successes(raw)
    counts = {(r.property_name, r.item_name_standard): r["count"]
              for r in ok.groupBy("property_name", "item_name_standard").count().collect()}
    assert counts == {("H", "good"): 8 + 52, (None, "good"): 2 + 52}
    null_series = ok.where(F.col("property_name").isNull()).orderBy("booking_date").first()
    assert null_series.raw == pytest.approx(1.0)


def test_monthly_roll_up_has_twelve_months_and_clamps(spark):
    rows = [("H", "K", "C", "down", d.date(), float(100 - 10 * i))
            for i, d in enumerate(pd.date_range("2023-10-01", periods=9, freq="7D"))]
    weekly = spark.createDataFrame(rows, "property_name string, cost_center_name string, "
                                   "category_standard string, item_name_standard string, "
                                   "booking_date date, gross_amount double")
    cutoff = spark.createDataFrame([(dt.date(2023, 11, 30), dt.date(2023, 11, 30))],
                                   "latest_date date, cutoff date")
    raw = fanout.successes(fanout.fan_out(forecast.model_input(weekly), LinearTrendModel()))
    monthly = forecast.monthly_predictions(forecast.repaired_predictions(raw), cutoff)
    got = monthly.orderBy("booking_date").collect()
    assert len(got) == 12 and got[0].booking_date == dt.date(2023, 12, 31)
    assert all(r.predicted >= 0 for r in got) and got[-1].predicted == 0.0
    assert got[0].series_id == "H__K__C__down"


def test_components_name_trend_changepoints_and_yearly_terms(spark):
    start = dt.date(2020, 1, 5)
    rows = [("H", "K", "C", "long", start + dt.timedelta(days=7 * k),
             float(50 + k + 10 * np.sin(k / 8.3))) for k in range(150)]
    rows.append(("H", "K", "C", "single", dt.date(2024, 1, 7), 3.0))
    history = spark.createDataFrame(rows, "property_name string, cost_center_name string, "
                                    "category_standard string, item_name_standard string, "
                                    "booking_date date, gross_amount double")
    comps = fanout.fit_components(history, TrendSeasonModel()).collect()
    long_rows = [r for r in comps if r.item_name_standard == "long"]
    kinds = {}
    for r in long_rows:
        kinds[r.component] = kinds.get(r.component, 0) + 1
    assert kinds["changepoint_delta"] == 25
    assert kinds["yearly_sin"] == 10 and kinds["yearly_cos"] == 10
    assert kinds["slope"] == kinds["offset"] == kinds["noise_sigma"] == 1
    assert all(r.error is None for r in long_rows)
    single = [r for r in comps if r.item_name_standard == "single"]
    assert len(single) == 1 and single[0].component is None and "two" in single[0].error


def test_series_are_fitted_once_for_several_models_over_every_core(spark):
    rows = [("H", "K", "C", name, d.date(), float(i * i)) for name in ("a", None)
            for i, d in enumerate(pd.date_range("2024-01-07", periods=6, freq="7D"))]
    rows.append(("H", "K", "C", "single", dt.date(2024, 1, 7), 5.0))
    weekly = spark.createDataFrame(rows, "property_name string, cost_center_name string, "
                                   "category_standard string, item_name_standard string, "
                                   "booking_date date, gross_amount double")
    panel = forecast.model_input(weekly)
    models = [LinearTrendModel(), WeeklyMeanModel()]
    both = fanout.fan_out(panel, models)
    alone = fanout.fan_out(panel, models[0]).unionByName(fanout.fan_out(panel, models[1]))
    assert sorted(both.collect(), key=str) == sorted(alone.collect(), key=str)
    assert both.where("error is null").groupBy("model").count().where("count = 116").count() == 2
    assert both.rdd.getNumPartitions() >= 4 * spark.sparkContext.defaultParallelism
    # stored fits have one row per series and model, failed ones included
    fits = fanout.fit_series(fanout.series_rows(panel, SERIES_KEYS), models)
    assert fits.count() == 6 and fanout.failures(fits).count() == 2
