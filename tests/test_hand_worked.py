"""Jobs and steps on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from spendcast.operators import fanout, forecast, resample, series
from spendcast.operators.models import MODELS
from spendcast.operators.repair import repair_counts
from spendcast.plans.curation_jobs import item_transactions_lookup
from spendcast.plans.series_jobs import as_of_monthly_spend, series_daily_lookup
from tests import tables

DAY = dt.date
SERIES = ("H", None, "C", "milk")
KEYS = "property_name string, cost_center_name string, category_standard string, item_name_standard string"
DAILY = f"{KEYS}, booking_date date, gross_amount decimal(18,2)"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Milk with a spelling variant and a re-sent line, and bread."""
    path = str(tmp_path_factory.mktemp("tables"))
    jan, mar = dt.datetime(2024, 1, 20), dt.datetime(2024, 3, 1)
    named = {
        "bookings": tables.bookings(spark, [
            (1, "2024-01-05", 10, "H", "milk", None, jan), (2, "2024-01-05", 5, " H ", " MILK", "NA", jan),
            (1, "2024-01-05", 12, "H", "milk", None, mar), (3, "2024-02-10", 7, "H", "bread", "Bar", mar),
            (4, "2024-02-31", 99, "H", "milk", None, mar)]),
        "item_mapping": tables.mapping(spark, [("milk", "Whole Milk", "Dairy", "11111", "0"),
                                               ("bread", "bread", "Bakery", "22222", "0")]),
        "categories": tables.categories(spark), "item_corrections": tables.corrections(spark)}
    for name, df in named.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_item_lookup_ignores_case_and_outer_space(spark, folder):
    found = item_transactions_lookup(spark, folder, " WHOLE milk\t").collect()
    assert sorted(r.gross_amount for r in found) == [5, 10, 12]
    assert item_transactions_lookup(spark, folder, "bread").count() == 1
    assert item_transactions_lookup(spark, folder, "gold").count() == 0


def test_series_lookup_matches_null_values(spark, folder):
    assert [tuple(r) for r in series_daily_lookup(spark, folder, ("H", None, "Dairy", "whole milk")).collect()] == [
        (DAY(2024, 1, 5), Decimal(27))]
    assert series_daily_lookup(spark, folder, ("H", "Bar", "Dairy", "whole milk")).count() == 0


def test_earlier_load_time_shows_the_versions_of_that_time(spark, folder):
    january = ("H", "Dairy", DAY(2024, 1, 31))
    assert [tuple(r) for r in as_of_monthly_spend(spark, folder, dt.datetime(2024, 1, 20)).collect()] == [
        (*january, Decimal(15))]
    now = {tuple(r) for r in as_of_monthly_spend(spark, folder).collect()}
    assert now == {(*january, Decimal(17)), ("H", "Bakery", DAY(2024, 2, 29), Decimal(7))}


def test_cutoff_is_the_month_end_of_the_latest_day_of_any_series(spark):
    daily = spark.createDataFrame([(*SERIES, DAY(2024, 2, 3), Decimal(1)),
                                   (*SERIES[:3], "bread", DAY(2023, 12, 31), Decimal(1))], DAILY)
    assert tuple(series.spend_cutoff(daily).first()) == (DAY(2024, 2, 3), DAY(2024, 2, 29))


def test_actuals_of_a_series_that_starts_after_the_last_sunday_count_in_the_next_month(spark):
    # 28 January 2024 is that month's last Sunday; the series starts on the 30th.
    daily = spark.createDataFrame([(*SERIES, DAY(2024, 1, 30), Decimal(3)), (*SERIES, DAY(2024, 2, 5), Decimal(4)),
                                   (*SERIES, DAY(2024, 2, 29), Decimal(5))], DAILY)
    cutoff = series.spend_cutoff(daily)
    weekly = resample.month_aligned_weekly(daily, cutoff)
    actuals = forecast.monthly_actuals(weekly, daily, cutoff).collect()
    assert [(r.booking_date, r.gross_amount) for r in actuals] == [(DAY(2024, 2, 29), Decimal(12))]


def test_aligning_keeps_repeated_and_future_dates(spark):
    weekly = spark.createDataFrame([(*SERIES, DAY(2024, 2, 4), Decimal(1)), (*SERIES, DAY(2024, 2, 4), Decimal(2))], DAILY)
    predictions = spark.createDataFrame([(*SERIES, DAY(2024, 2, 4), 1.5), (*SERIES, DAY(2024, 2, 11), 2.5)],
                                        f"{KEYS}, booking_date date, predicted double")
    rows = [(r.booking_date.day, r.gross_amount, r.predicted) for r in forecast.align_weekly(weekly, predictions).collect()]
    assert sorted(rows, key=str) == [(11, None, 2.5), (4, Decimal(1), 1.5), (4, Decimal(2), 1.5)]


def test_repair_counts_add_up_and_show_series_without_negatives(spark):
    repaired = spark.createDataFrame([("a", -1.0, 2.0), ("a", -3.0, -3.0), ("a", 4.0, 4.0), ("b", 0.0, 0.0)],
                                     "name string, value double, repaired double")
    assert {tuple(r) for r in repair_counts(repaired, ["name"]).collect()} == {("a", 2, 1, 1), ("b", 0, 0, 0)}


def test_models_over_the_same_series_keep_their_own_monthly_rows(spark):
    # Weekly spend of 1, 2, 3 and 4: the line goes on with 5, 6, ...; the mean stays 2.5.
    sundays = [DAY(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(4)]
    weekly = spark.createDataFrame([(*SERIES, d, Decimal(i + 1)) for i, d in enumerate(sundays)], DAILY)
    cutoff = spark.createDataFrame([(DAY(2024, 1, 31),)], "cutoff date")
    panel = forecast.model_input(weekly)
    raw = fanout.fan_out(panel, MODELS["linear_trend"]).unionByName(fanout.fan_out(panel, MODELS["weekly_mean"]))
    monthly = forecast.monthly_predictions(forecast.repaired_predictions(fanout.successes(raw)), cutoff).collect()
    february = {r.model: r.predicted for r in monthly if r.booking_date == DAY(2024, 2, 29)}
    assert february == {"linear_trend": pytest.approx(5 + 6 + 7 + 8), "weekly_mean": pytest.approx(10)}
    assert len(monthly) == 24
