"""Booking-date parsing and the calendar arithmetic of weekly and monthly resampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOOKING_DATE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_booking_date(text: Column | str) -> Column:
    """Date of a cleaned text ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real day.

    Anything else (other shapes, impossible days such as 2023-02-30, words) is null; the
    time of day is dropped.
    """
    t = _c(text)
    return F.when(t.rlike(BOOKING_DATE), F.substring(t, 1, 10).try_cast("date"))


def date_status(text: Column | str, parsed: Column | str) -> Column:
    """``missing`` for a null text, ``bad`` for an unparseable one, else ``ok``."""
    return (F.when(_c(text).isNull(), F.lit("missing"))
            .when(_c(parsed).isNull(), F.lit("bad"))
            .otherwise(F.lit("ok")))


def week_end(d: Column | str) -> Column:
    """The Sunday on or after the day."""
    return F.next_day(F.date_sub(_c(d), 1), "SUN")


def last_sunday(d: Column | str) -> Column:
    """The last Sunday of the day's month."""
    return F.next_day(F.date_sub(F.last_day(_c(d)), 7), "SUN")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")


def week_of_month(d: Column | str) -> Column:
    """Week number inside the month, 1 to 6, weeks starting on Monday."""
    return F.ceil((F.dayofmonth(_c(d)) + F.weekday(month_start(d))) / F.lit(7)).cast("int")


def first_sunday(d: Column | str) -> Column:
    """The first Sunday of the day's month."""
    return F.next_day(F.date_sub(month_start(d), 1), "SUN")


def week_of_month_sunday(d: Column | str) -> Column:
    """First Sunday of the month plus seven days per week of month after the first."""
    return F.date_add(first_sunday(d), (week_of_month(d) - 1) * 7)


def month_index(d: Column | str) -> Column:
    """Calendar months since year 0: differences give whole-month recency."""
    return (F.year(_c(d)) * 12 + F.month(_c(d))).cast("int")


def month_aligned_label(d: Column | str, series_first_date: Column | str,
                        late_start_moves: bool = True) -> Column:
    """Sunday label of a day in month-aligned weekly resampling.

    A day takes the earlier of the Sunday on or after it and its month's last Sunday, so a
    month's trailing days join its last Sunday. With ``late_start_moves`` a series whose
    first day lies after its first month's last Sunday keeps the Sunday on or after those
    days, which is the first Sunday of the next month.
    """
    d, first = _c(d), _c(series_first_date)
    label = F.least(week_end(d), last_sunday(d))
    if not late_start_moves:
        return label
    late = (month_start(d) == month_start(first)) & (first > last_sunday(first))
    return F.when(late, week_end(d)).otherwise(label)
