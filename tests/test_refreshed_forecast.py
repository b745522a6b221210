"""A stored forecast after new bookings; all amounts are made up for the tests."""

import datetime as dt

from spendcast.operators import fanout, forecast
from spendcast.plans.forecast_jobs import LINEAR_TREND, SeriesPanels, forecast_from_raw
from spendcast.plans.refreshed_forecast import StoredForecast
from spendcast.schemas import SERIES_KEYS

CUTOFF = dt.date(2024, 3, 31)
SUNDAYS = [dt.date(2024, 3, 3) + dt.timedelta(days=7 * i) for i in range(5)]


def panels(spark, amounts):
    """Weekly amounts by property; the other keys are null."""
    rows = [(p, None, None, None, CUTOFF, day, a) for p, values in amounts.items() for day, a in zip(SUNDAYS, values)]
    text = ", ".join(f"{k} string" for k in SERIES_KEYS)
    weekly = spark.createDataFrame(rows, f"{text}, source_month date, booking_date date, gross_amount int")
    return SeriesPanels(weekly, spark.createDataFrame([(CUTOFF,)], "cutoff date"), None)


def test_only_changed_series_are_fitted(spark, scratch):
    job = StoredForecast(spark, scratch)
    first = {"same": [1, 2, 3, 4, 5], "changed": [5, 5, 5, 5, 5], "gone": [1, 1, 1, 1, 1], "short": [7], None: [2, 2, 2, 2, 2]}
    assert job.refresh(panels(spark, first)) == 5
    before = {(r[0], r["booking_date"]): r["predicted"] for r in job.predictions().collect()}
    now = {k: v for k, v in first.items() if k != "gone"} | {"changed": [5, 5, 5, 5, 9], "new": [3, 3, 3, 3, 3]}
    current = panels(spark, now)
    assert job.refresh(current) == 2
    whole = forecast_from_raw(fanout.fan_out(forecast.model_input(current.weekly), LINEAR_TREND), current)
    expected = {(r[1], r["booking_date"]): r["predicted"] for r in whole.predictions.collect()}
    found = job.predictions().collect()
    assert {(r[0], r["booking_date"]): r["predicted"] for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r["earlier_predicted"] == before.get((r[0], r["booking_date"]))
        assert r["refitted"] == (r[0] in {"changed", "new"})
    assert [r[0] for r in job.failures().collect()] == ["short"]
    assert job.refresh(current) == 0
    assert {(r[0], r["booking_date"]): r["predicted"] for r in job.predictions().collect()} == expected
