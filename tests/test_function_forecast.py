import datetime as dt

import pandas as pd

from spendcast.operators.fanout import failures, fan_out_functions, successes
from spendcast.plans.forecast_jobs import last_year, recent_mean

MONTHLY = ("property_name string, cost_center_name string, category_standard string, "
           "item_name_standard string, booking_date date, gross_amount decimal(18,2)")
CUTOFF = dt.date(2024, 2, 29)


def monthly(spark, series):
    """Rows of the months up to the cutoff, one amount each."""
    ends = [d.date() for d in pd.date_range(end=CUTOFF, periods=24, freq="ME")]
    rows = [("H", None, "C", item, day, amount) for item, amounts in series.items()
            for day, amount in zip(ends[-len(amounts):], amounts)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=[c.split()[0] for c in MONTHLY.split(", ")]).astype(
        {"gross_amount": float}), MONTHLY.replace("decimal(18,2)", "double"))


def test_functions_get_the_cutoff_if_they_ask_and_fail_alone(spark):
    panel = monthly(spark, {"old": range(1, 15), "new": [4, 8]})
    done = fan_out_functions(panel, [last_year, recent_mean], CUTOFF)
    got = {(r.item_name_standard, r.model, r.booking_date): r.raw for r in successes(done).collect()}
    # 14 months worth 1 to 14: those of March 2023 to February 2024 are worth 3 to 14
    assert got["old", "last_year", dt.date(2024, 3, 31)] == 3
    assert got["old", "last_year", dt.date(2025, 2, 28)] == 14
    assert got["old", "recent_mean", dt.date(2024, 3, 31)] == 8.5
    assert got["new", "recent_mean", dt.date(2025, 2, 28)] == 6
    assert len(got) == 36
    failed, = failures(done).collect()
    assert (failed.item_name_standard, failed.model) == ("new", "last_year")
    assert "fewer than twelve months" in failed.error


def test_only_failures_leave_an_empty_result(spark):
    done = fan_out_functions(monthly(spark, {"new": [4, 8]}), [last_year], CUTOFF)
    assert successes(done).count() == 0 and failures(done).count() == 1
