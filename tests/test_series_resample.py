import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendcast.operators import resample, series
from spendcast.schemas import SERIES_KEYS

DAILY = "property_name string, cost_center_name string, category_standard string, " \
        "item_name_standard string, booking_date date, gross_amount decimal(18,2)"


def daily_frame(spark, series_days):
    """``series_days``: {item: [(date, amount), ...]} for one property and cost centre."""
    rows = [("H", "K", "C", item, d, Decimal(str(a)))
            for item, days in series_days.items() for d, a in days]
    return spark.createDataFrame(rows, DAILY)


def cutoff_frame(spark, cutoff):
    return spark.createDataFrame([(cutoff, cutoff)], "latest_date date, cutoff date")


def ones(start, end):
    n = (end - start).days + 1
    return [(start + dt.timedelta(days=i), 1) for i in range(n)]


def test_eligibility_thresholds(spark):
    rows = [("H", "K", "C", f"s{d}_{m}", d, m) for d, m in
            [(10, 0), (11, 3), (20, 0), (21, 3), (21, 4)]]
    profile = spark.createDataFrame(
        rows, "property_name string, cost_center_name string, category_standard string, "
              "item_name_standard string, no_of_days long, months_difference int")
    got = {r.item_name_standard: (r.selected, r.unselected)
           for r in series.eligibility(profile).collect()}
    assert got == {"s10_0": (False, True), "s11_3": (True, True), "s20_0": (True, True),
                   "s21_3": (True, False), "s21_4": (False, True)}


def test_profile_counts_iso_weeks_and_months(spark):
    daily = daily_frame(spark, {"a": [(dt.date(2024, 12, 30), 1), (dt.date(2025, 1, 2), -2)]})
    a = series.activity_profile(daily).first()
    assert (a.no_of_days, a.no_of_weeks, a.no_of_months) == (2, 1, 2)
    daily = daily_frame(spark, {"b": [(dt.date(2024, 1, 31), 1)],
                                "c": [(dt.date(2024, 5, 1), 0)]})
    prof = {r.item_name_standard: r for r in series.activity_profile(daily).collect()}
    assert prof["b"].months_difference == 4 and prof["b"].latest_date == dt.date(2024, 5, 1)
    assert prof["c"].months_difference == 0 and prof["c"].no_of_days == 1


def test_daily_totals_all_null_day_is_zero(spark):
    rows = [("H", "K", "C", "a", dt.date(2024, 1, 1), None),
            ("H", "K", "C", "a", dt.date(2024, 1, 1), None),
            (None, "K", "C", "a", dt.date(2024, 1, 1), Decimal("2.5")),
            (None, "K", "C", "a", dt.date(2024, 1, 1), Decimal("-1.0"))]
    curated = spark.createDataFrame(rows, DAILY)
    got = {r.property_name: r.gross_amount for r in series.daily_totals(curated).collect()}
    assert got == {"H": Decimal("0.00"), None: Decimal("1.50")}


def _weekly(spark, days, cutoff, late_start_moves=True):
    daily = daily_frame(spark, {"a": days})
    return sorted((r.booking_date, int(r.gross_amount), r.source_month)
                  for r in resample.month_aligned_weekly(daily, cutoff_frame(spark, cutoff),
                                                         late_start_moves=late_start_moves)
                  .collect())


def test_month_aligned_weekly_hand_worked_months(spark):
    got = _weekly(spark, ones(dt.date(2024, 1, 1), dt.date(2024, 3, 31)), dt.date(2024, 3, 31))
    sizes = [(d.isoformat()[5:], n) for d, n, _ in got]
    assert sizes == [("01-07", 7), ("01-14", 7), ("01-21", 7), ("01-28", 10), ("02-04", 4),
                     ("02-11", 7), ("02-18", 7), ("02-25", 11), ("03-03", 3), ("03-10", 7),
                     ("03-17", 7), ("03-24", 7), ("03-31", 7)]


def test_late_start_keeps_next_month_sunday_twice(spark):
    got = _weekly(spark, [(dt.date(2024, 1, 30), 1), (dt.date(2024, 1, 31), 1),
                          (dt.date(2024, 2, 1), 1)], dt.date(2024, 2, 29))
    feb, jan = dt.date(2024, 2, 29), dt.date(2024, 1, 31)
    assert got == [(dt.date(2024, 2, 4), 1, feb), (dt.date(2024, 2, 4), 2, jan),
                   (dt.date(2024, 2, 11), 0, feb), (dt.date(2024, 2, 18), 0, feb),
                   (dt.date(2024, 2, 25), 0, feb)]
    late_only = _weekly(spark, [(dt.date(2024, 2, 26), 5)], dt.date(2024, 2, 29))
    assert late_only == [(dt.date(2024, 3, 3), 5, feb)]


def test_own_month_variant_keeps_days_in_their_month(spark):
    daily = daily_frame(spark, {"a": [(dt.date(2024, 1, 30), 1), (dt.date(2024, 1, 31), 1),
                                      (dt.date(2024, 2, 1), 1)]})
    got = sorted((r.booking_date, int(r.gross_amount)) for r in
                 resample.own_month_weekly(daily, cutoff_frame(spark, dt.date(2024, 2, 29)))
                 .collect())
    assert got[0] == (dt.date(2024, 1, 28), 2)
    assert got[1] == (dt.date(2024, 2, 4), 1)


def test_sparse_weekly_equals_gap_filled_then_weekly(spark, sf001):
    from spendcast.plans.stages import SpendStages
    st = SpendStages(spark, sf001)
    direct = resample.weekly_from_gap_filled(st.gap_filled)
    assert sorted(direct.collect()) == sorted(st.weekly.collect())


def test_resampling_laws(spark, sf001):
    from spendcast.plans.stages import SpendStages
    st = SpendStages(spark, sf001)
    cutoff = st.cutoff.first()["cutoff"]
    filled = st.gap_filled
    span = filled.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n"),
                                            F.countDistinct("booking_date").alias("d"),
                                            F.min("booking_date").alias("first"))
    for r in span.collect():
        assert r.n == r.d == (cutoff - r.first).days + 1
    weekly = st.weekly
    assert weekly.where(F.dayofweek("booking_date") != 1).count() == 0

    def totals(df):
        return {tuple(r[:4]): r[4] for r in
                df.groupBy(*SERIES_KEYS).agg(F.sum("gross_amount")).collect()}

    assert totals(filled) == totals(weekly) == totals(st.selected_daily)
    monthly = resample.monthly_totals(st.selected_daily, st.cutoff)
    assert totals(monthly) == totals(st.selected_daily)


def test_profile_counts_equal_distinct_counts(spark, sf001):
    from spendcast.plans.stages import SpendStages
    daily = SpendStages(spark, sf001).daily
    d = F.col("booking_date")
    exact = daily.groupBy(*SERIES_KEYS).agg(
        F.count_distinct(d), F.count_distinct(F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)),
        F.count_distinct(F.trunc(d, "month")))
    profile = series.activity_profile(daily).select(*SERIES_KEYS, "no_of_days", "no_of_weeks", "no_of_months")
    assert sorted(map(tuple, profile.collect()), key=str) == sorted(map(tuple, exact.collect()), key=str)


def test_weekly_buckets_hold_one_to_thirteen_days(spark, sf001):
    from spendcast.functions.dates import month_aligned_label
    from spendcast.plans.stages import SpendStages
    st = SpendStages(spark, sf001)
    filled = series.join_series(st.gap_filled, series.series_bounds(st.gap_filled))
    sizes = (filled.groupBy(*SERIES_KEYS, F.last_day("booking_date"),
                            month_aligned_label(F.col("booking_date"), F.col("first_date")))
             .count().agg(F.min("count"), F.max("count")).first())
    assert sizes[0] >= 1 and sizes[1] <= 13
