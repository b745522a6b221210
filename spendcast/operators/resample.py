"""Calendar resampling of daily series: gap filling, month-aligned weeks and months.

Gap filling costs series times days whatever the number of bookings, so it runs after
series selection. Days and months are one ``groupBy`` over the union of the sparse
daily rows and a zero-amount calendar grid, instead of a grid-to-data join: one shuffle,
with map-side partial sums. Weeks are filled in after the sums, without a shuffled grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import last_sunday, month_aligned_label, month_start, week_end
from spendcast.operators.series import join_series, money_sum, series_bounds
from spendcast.schemas import MONEY, SERIES_KEYS


def _grid(frame: DataFrame, start, stop, step_days: int, keys: list[str]) -> DataFrame:
    """Rows of ``frame`` exploded into dates from ``start`` to ``stop`` every ``step_days``.

    An empty range (``start`` after ``stop``) gives no rows; ``sequence`` alone would count
    down.
    """
    n = F.floor(F.datediff(stop, start) / F.lit(step_days)).cast("int")
    steps = F.when(start <= stop, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    return (frame.select(*keys, start.alias("_start"), F.explode(steps).alias("_i"))
            .select(*keys, F.date_add("_start", F.col("_i") * step_days).alias("booking_date")))


def gap_filled_daily(daily: DataFrame, cutoff: DataFrame, keys: list[str] = SERIES_KEYS
                     ) -> DataFrame:
    """One row per series and day from the series' first day to the cutoff, 0 on empty days."""
    bounds = series_bounds(daily, keys).crossJoin(F.broadcast(cutoff.select("cutoff")))
    grid = _grid(bounds, F.col("first_date"), F.col("cutoff"), 1, keys) \
        .withColumn("gross_amount", F.lit(0).cast(MONEY))
    return (daily.select(*keys, "booking_date", "gross_amount").unionByName(grid)
            .groupBy(*keys, "booking_date").agg(money_sum().alias("gross_amount")))


def weekly_from_gap_filled(filled: DataFrame, keys: list[str] = SERIES_KEYS,
                           late_start_moves: bool = True) -> DataFrame:
    """Month-aligned weekly sums of a gap-filled daily panel (the direct definition)."""
    first = series_bounds(filled, keys)
    labelled = join_series(filled, first, keys, broadcast_right=True)
    label = month_aligned_label(F.col("booking_date"), F.col("first_date"), late_start_moves)
    return (labelled.groupBy(*keys, F.last_day("booking_date").alias("source_month"),
                             label.alias("week_date"))
            .agg(money_sum().alias("gross_amount"))
            .withColumnRenamed("week_date", "booking_date")
            .select(*keys, "source_month", "booking_date", "gross_amount"))


def month_aligned_weekly(daily: DataFrame, cutoff: DataFrame, keys: list[str] = SERIES_KEYS,
                         late_start_moves: bool = True) -> DataFrame:
    """Month-aligned weekly sums of the sparse daily panel, with the weeks between them as 0.

    Equal to gap filling followed by ``weekly_from_gap_filled``, but only weeks with bookings are
    shuffled and sorted; each then adds the empty weeks up to the next. A day ``d`` takes
    the earlier of the Sunday on or after it and its month's last Sunday; with
    ``late_start_moves`` a series starting after its first month's last Sunday keeps the
    Sunday on or after its first days, so that Sunday appears under two source months.
    """
    day, week = F.col("booking_date"), F.col("_week")
    booked = (daily.select(*keys, "booking_date", "gross_amount").repartition(*keys)
              .groupBy(*keys, F.last_day(day).alias("source_month"), F.least(week_end(day), last_sunday(day)).alias("_week"))
              .agg(money_sum().alias("gross_amount"), F.min(day).alias("_first")))
    ordered = Window.partitionBy(*keys).orderBy("_week")
    # days after their month's last Sunday are alone in their week only where the series starts with them
    late = F.lit(late_start_moves) & (F.row_number().over(ordered) == 1) & (F.col("_first") > week)
    last = F.date_add(last_sunday("cutoff"), 7)
    rows = booked.select("*", late.alias("_late"), F.lead(week).over(ordered).alias("_next")).crossJoin(
        F.broadcast(cutoff.select("cutoff")))
    weeks = F.floor(F.datediff(F.least("_next", last), week) / 7).cast("int")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.greatest(weeks - 1, F.lit(0)))).alias("_i"))
    own, later = F.col("_i") == 0, F.date_add(week, F.col("_i") * 7)
    return rows.select(
        *keys, F.when(own, F.col("source_month")).otherwise(F.last_day(later)).alias("source_month"),
        F.when(own & F.col("_late"), F.date_add(week, 7)).otherwise(later).alias("booking_date"),
        F.when(own, F.col("gross_amount")).otherwise(F.lit(0).cast(MONEY)).alias("gross_amount"))


def own_month_weekly(daily: DataFrame, cutoff: DataFrame, keys: list[str] = SERIES_KEYS
                     ) -> DataFrame:
    """Weekly sums where every day stays in its own month: one row per series and Sunday."""
    weekly = month_aligned_weekly(daily, cutoff, keys, late_start_moves=False)
    return (weekly.groupBy(*keys, "booking_date").agg(money_sum().alias("gross_amount")))


def monthly_totals(daily: DataFrame, cutoff: DataFrame, keys: list[str] = SERIES_KEYS
                   ) -> DataFrame:
    """One row per series and month from the first booking's month to the cutoff month.

    ``booking_date`` is the month's last day; empty months are 0.
    """
    bounds = series_bounds(daily, keys).crossJoin(F.broadcast(cutoff.select("cutoff")))
    n = F.months_between(month_start("cutoff"), month_start("first_date")).cast("int")
    grid = (bounds.select(*keys, month_start("first_date").alias("_m0"),
                          F.explode(F.sequence(F.lit(0), n)).alias("_i"))
            .select(*keys, F.last_day(F.add_months("_m0", F.col("_i"))).alias("booking_date"),
                    F.lit(0).cast(MONEY).alias("gross_amount")))
    sparse = daily.select(*keys, F.last_day("booking_date").alias("booking_date"),
                          "gross_amount")
    return (sparse.unionByName(grid).groupBy(*keys, "booking_date")
            .agg(money_sum().alias("gross_amount")))


def day_calendar(start: F.Column, stop: F.Column, frame: DataFrame) -> DataFrame:
    """One row per day between two dates held by a one-row frame."""
    return _grid(frame, start, stop, 1, [])
