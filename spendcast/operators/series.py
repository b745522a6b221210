"""Series aggregation and selection: daily totals, cutoff, activity profile, eligibility.

A series is the four dimension values of ``SERIES_KEYS``; a null is a value of its own, so
every join on series keys is null-safe. Aggregations run with Spark's map-side partial
step, so a series holding a large share of all rows is reduced per task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import month_index
from spendcast.functions.joins import bounded_broadcast, null_safe_on
from spendcast.schemas import MONEY, SERIES_KEYS

# Selection thresholds: selected series have at least this many active days and were
# active less than this many calendar months before the latest booking.
SELECT_MIN_DAYS = 11
RECENT_MONTHS = 4
# Series with fewer active days than this, or inactive for RECENT_MONTHS, are unselected.
UNSELECT_BELOW_DAYS = 21


def money_sum(col: str = "gross_amount") -> F.Column:
    """Sum of amounts where nulls add nothing and an all-null sum is 0."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def daily_totals(curated: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One row per series and booking day with the day's summed amount."""
    return (curated.groupBy(*keys, "booking_date")
            .agg(money_sum().alias("gross_amount")))


def spend_cutoff(curated_or_daily: DataFrame) -> DataFrame:
    """One row: the latest booking day and the last day of its month."""
    return (curated_or_daily.agg(F.max("booking_date").alias("latest_date"))
            .select("latest_date", F.last_day("latest_date").alias("cutoff")))


def _bitmap_distinct(index: F.Column) -> F.Column:
    """Exact distinct count of a small non-negative integer, as one mergeable bitmap.

    Indexes below 32768 fit one bitmap bucket, which covers week indexes until the year
    2528 and month indexes until the year 4630.
    """
    return F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(index + 1)))


def activity_profile(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Per series: active days, ISO weeks and months, first and last day, and recency.

    ``months_difference`` counts calendar months from the series' last day to the latest
    day of any series. ``daily`` has one row per series and day, so days are a row count;
    weeks and months are counted exactly, with bitmaps of their indexes, in the same pass.
    """
    d = F.col("booking_date")
    # Monday-aligned weeks since 1900-01-01 (a Monday) match ISO weeks one to one.
    week = F.floor(F.datediff(d, F.lit("1900-01-01").cast("date")) / 7)
    month = (F.year(d) - 1900) * 12 + F.month(d) - 1
    counts = [F.count(F.lit(1)), _bitmap_distinct(week.cast("long")),
              _bitmap_distinct(month.cast("long"))]
    per_series = daily.groupBy(*keys).agg(
        counts[0].cast("long").alias("no_of_days"),
        counts[1].cast("long").alias("no_of_weeks"),
        counts[2].cast("long").alias("no_of_months"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"))
    latest = F.broadcast(per_series.agg(F.max("last_date").alias("latest_date")))
    return (per_series.crossJoin(latest)
            .withColumn("months_difference",
                        (month_index("latest_date") - month_index("last_date")).cast("int")))


def eligibility(profile: DataFrame, keys: list[str] = SERIES_KEYS,
                select_min_days: int = SELECT_MIN_DAYS, recent_months: int = RECENT_MONTHS,
                unselect_below_days: int = UNSELECT_BELOW_DAYS) -> DataFrame:
    """Selected and unselected flags per series; a series can carry both."""
    days, months = F.col("no_of_days"), F.col("months_difference")
    return profile.select(
        *keys, "no_of_days", "months_difference",
        ((days >= select_min_days) & (months < recent_months)).alias("selected"),
        ((days < unselect_below_days) | (months >= recent_months)).alias("unselected"))


def restrict_to(panel: DataFrame, series: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Rows of ``panel`` whose series is in ``series``, matched null-safely on all keys.

    The series table has one row per series, far fewer than the panel; it is broadcast
    when its counted size is within the broadcast bound.
    """
    right = bounded_broadcast(series.select(*keys))
    return panel.join(right, null_safe_on(panel, right, keys), "left_semi")


def selected_series(flags: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    return flags.where("selected").select(*keys)


def unselected_series(flags: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    return flags.where("unselected").select(*keys)


def series_bounds(daily: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """First booking day of every series."""
    return daily.groupBy(*keys).agg(F.min("booking_date").alias("first_date"))


def join_series(left: DataFrame, right: DataFrame, keys: list[str] = SERIES_KEYS,
                how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Null-safe join on the series keys keeping the left key columns once.

    With ``broadcast_right`` the right side (one row per series) is broadcast when its
    counted size is within the broadcast bound.
    """
    renamed = bounded_broadcast(right) if broadcast_right else right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, "_r_" + k)
    cond = null_safe_on(left, renamed, keys, ["_r_" + k for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*["_r_" + k for k in keys])
