"""When series become regular enough to forecast, fall silent or come back.

``arrivals`` has one row per series and booking day with ``load_day``, the day on which the first
booking of that series and day was loaded. A series is selected at the end of a load day when, by
then, it has enough booking days and its latest one is recent compared with that of all series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.functions.dates import month_index
from spendcast.operators.series import RECENT_MONTHS, SELECT_MIN_DAYS
from spendcast.schemas import SERIES_KEYS

ARRIVALS_SCHEMA = ", ".join(f"{k} string" for k in SERIES_KEYS) + ", booking_date date, load_day date"


def first_arrivals(rows: DataFrame) -> DataFrame:
    """The first load day of every series and booking day."""
    return rows.groupBy(*SERIES_KEYS, "booking_date").agg(F.min("load_day").alias("load_day"))


def status_changes(arrivals: DataFrame) -> DataFrame:
    """Load days at whose end a series is selected and was not the day before, or the reverse.

    A series falls silent without a booking of its own, once other series reach a month far
    enough after its latest booking. When each month was reached is one row with an array of at
    most one entry per calendar month, so no series has to be compared with any other.
    """
    months = (arrivals.groupBy(month_index("booking_date").alias("month"))
              .agg(F.min("load_day").alias("day"))
              .agg(F.collect_list(F.struct("month", "day")).alias("reached")))
    own_days = arrivals.groupBy(*SERIES_KEYS, "load_day").agg(
        F.count(F.lit(1)).alias("added"), F.max("booking_date").alias("newest"))
    order = Window.partitionBy(*SERIES_KEYS).orderBy("load_day")
    too_late = month_index("last_date") + RECENT_MONTHS
    known = (own_days
             .select(*SERIES_KEYS, "load_day", F.sum("added").over(order).alias("days"),
                     F.max("newest").over(order).alias("last_date"),
                     F.lead("load_day").over(order).alias("next_load"))
             .crossJoin(F.broadcast(months))
             .withColumn("silent_on", F.array_min(F.transform(
                 F.filter("reached", lambda m: m["month"] >= too_late), lambda m: m["day"]))))
    silent = F.col("silent_on")
    at_load = F.struct(F.col("load_day").alias("changed_on"),
                       ((F.col("days") >= SELECT_MIN_DAYS)
                        & (silent.isNull() | (silent > F.col("load_day")))).alias("selected"))
    falls_silent = F.when((silent > F.col("load_day"))
                          & (F.col("next_load").isNull() | (silent < F.col("next_load"))),
                          F.struct(silent.alias("changed_on"), F.lit(False).alias("selected")))
    states = known.select(*SERIES_KEYS, "last_date",
                          F.inline(F.array_compact(F.array(at_load, falls_silent))))
    before = F.lag("selected", 1, False).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("changed_on"))
    return (states.withColumn("_before", before).where(F.col("selected") != F.col("_before"))
            .select(*SERIES_KEYS, "changed_on", "selected", "last_date"))


def needed_arrivals(arrivals: DataFrame, open_day) -> DataFrame:
    """The part of ``arrivals`` that decides changes at the end of ``open_day`` and later.

    Of the days before it, the latest ``SELECT_MIN_DAYS`` booking days of a series tell whether
    it has enough of them and which one is the latest, however long its history is.
    """
    latest = Window.partitionBy(*SERIES_KEYS, F.col("load_day") < F.lit(open_day)) \
        .orderBy(F.desc("booking_date"))
    return (arrivals.withColumn("_rank", F.row_number().over(latest))
            .where((F.col("load_day") >= F.lit(open_day)) | (F.col("_rank") <= SELECT_MIN_DAYS))
            .drop("_rank"))
