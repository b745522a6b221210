import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendcast.plans.forecast_jobs import (LINEAR_TREND, TREND_SEASON, SeriesPanels, backtest,
                                           backtest_summary)
from spendcast.schemas import SERIES_KEYS

WEEKLY = ("property_name string, cost_center_name string, category_standard string, "
          "item_name_standard string, source_month date, booking_date date, "
          "gross_amount decimal(18,2)")


def test_held_out_months_of_a_linear_series_are_predicted_exactly(spark):
    # Made-up weekly spend rising by 2 a week, labelled by Sundays in their own month.
    start = dt.date(2022, 1, 2)
    rows = []
    for k in range(100):
        d = start + dt.timedelta(days=7 * k)
        month_end = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) \
            - dt.timedelta(days=1)
        rows.append(("H", "K", "C", "line", month_end, d, Decimal(100 + 2 * k)))
    # The last three whole months are held out.
    cutoff_day = dt.date(2023, 8, 31)
    weekly = spark.createDataFrame([r for r in rows if r[5] <= cutoff_day], WEEKLY)
    cutoff = spark.createDataFrame([(cutoff_day,)], "cutoff date")
    actual = spark.createDataFrame([r for r in rows if r[5] > cutoff_day], WEEKLY).groupBy(
        *SERIES_KEYS, F.last_day("booking_date").alias("booking_date")).agg(
            F.sum("gross_amount").cast("double").alias("actual"))
    scored = backtest(SeriesPanels(weekly, cutoff, None), actual, [LINEAR_TREND, TREND_SEASON], months=3)
    linear = scored.where(F.col("model") == "linear_trend").collect()
    assert len(linear) == 3
    for r in linear:
        assert r.actual > 0 and r.abs_error == pytest.approx(0.0, abs=1e-6)
    summary = {r.model: r for r in backtest_summary(scored).collect()}
    assert summary["linear_trend"].wape == pytest.approx(0.0, abs=1e-9)
    assert summary["trend_season"].wape < 0.05
