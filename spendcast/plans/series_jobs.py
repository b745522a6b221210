"""Series jobs: daily totals, cutoff, profiles, eligibility, resampled panels and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.config import new_run_dir
from spendcast.functions import dates as D
from spendcast.functions.labels import series_label, split_label
from spendcast.functions.text import clean_text
from spendcast.operators import curate as cur
from spendcast.operators import resample, series
from spendcast.plans.curation_jobs import read_curated, write_curation
from spendcast.plans.stages import SpendStages
from spendcast.schemas import SERIES_KEYS
from spendcast.sources.tables import read_table


def monthly_active_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry job: monthly spend of every selected series, empty months as zero.

    Curates the bookings (writing the curated table and its quarantine), selects the
    active series, rolls them up by month from each series' first month to the cutoff
    month, and writes the monthly table.
    """
    run = new_run_dir(spark, "monthly_active_spend")
    curated_dir, _ = write_curation(SpendStages(spark, data_dir), run)
    curated = read_curated(spark, curated_dir)
    daily = series.daily_totals(curated)
    cutoff = series.spend_cutoff(daily)
    flags = series.eligibility(series.activity_profile(daily))
    selected_daily = series.restrict_to(daily, series.selected_series(flags))
    monthly = resample.monthly_totals(selected_daily, cutoff)
    out = f"{run}/monthly"
    monthly.write.mode("overwrite").parquet(out)
    return spark.read.schema(monthly.schema).parquet(out)


def daily_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-day curated amounts summed per series and day."""
    return SpendStages(spark, data_dir).daily


def spend_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest curated booking day and the last day of its month."""
    return SpendStages(spark, data_dir).cutoff


def series_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: active days, ISO weeks, months, first and last day, recency."""
    return SpendStages(spark, data_dir).profile


def approx_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity profile for dashboards; its single-pass counts are exact as well."""
    return series.activity_profile(SpendStages(spark, data_dir).daily)


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected and unselected flags of every series."""
    return SpendStages(spark, data_dir).flags


def unselected_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the series marked unselected, without gap filling."""
    stages = SpendStages(spark, data_dir)
    return series.restrict_to(stages.daily, series.unselected_series(stages.flags))


def gap_filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selected series with one row per day from its first day to the cutoff."""
    return SpendStages(spark, data_dir).gap_filled


def month_aligned_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected series in Monday-to-Sunday weeks cut at month ends."""
    return SpendStages(spark, data_dir).weekly


def own_month_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-aligned weeks where a late-starting series keeps its first days in their month."""
    stages = SpendStages(spark, data_dir)
    return resample.own_month_weekly(stages.selected_daily, stages.cutoff)


def monthly_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend of every series, selected or not, empty months as zero."""
    stages = SpendStages(spark, data_dir)
    return resample.monthly_totals(stages.daily, stages.cutoff)


def week_of_month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-of-month number and Sunday labels of every day from the first booking to the cutoff."""
    stages = SpendStages(spark, data_dir)
    span = stages.daily.agg(F.min("booking_date").alias("first_date"),
                            F.last_day(F.max("booking_date")).alias("cutoff"))
    days = resample.day_calendar(F.col("first_date"), F.col("cutoff"), span)
    d = F.col("booking_date")
    return days.select(d, D.week_of_month(d).alias("week_of_month"),
                       D.week_of_month_sunday(d).alias("week_sunday"),
                       D.last_sunday(d).alias("last_sunday"), F.last_day(d).alias("month_end"))


def series_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct series with its display label."""
    curated = SpendStages(spark, data_dir).curated
    return (curated.select(*SERIES_KEYS).distinct()
            .withColumn("series_id", series_label(*SERIES_KEYS)))


def split_series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four dimensions restored from label-only input."""
    labels = series_label_table(spark, data_dir).select("series_id").distinct()
    return labels.select("series_id", *split_label("series_id", SERIES_KEYS))


def series_daily_lookup(spark: SparkSession, data_dir: str,
                        series_values: tuple | None = None) -> DataFrame:
    """Daily history of one series (by default the series with the most curated rows)."""
    stages = SpendStages(spark, data_dir)
    if series_values is None:
        top = (stages.curated.groupBy(*SERIES_KEYS).count()
               .orderBy(F.desc("count"), *[F.asc_nulls_last(k) for k in SERIES_KEYS])
               .limit(1).collect())
        series_values = tuple(top[0][:4]) if top else (None,) * 4
    cond = None
    for key, value in zip(SERIES_KEYS, series_values):
        term = F.col(key).eqNullSafe(F.lit(value).cast("string"))
        cond = term if cond is None else cond & term
    return stages.daily.where(cond).select("booking_date", "gross_amount")


def monthly_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated spend per property, standard category and month, all series included."""
    curated = SpendStages(spark, data_dir).curated
    return (curated.groupBy("property_name", "category_standard",
                            F.last_day("booking_date").alias("booking_month"))
            .agg(series.money_sum().alias("gross_amount"), F.count(F.lit(1)).alias("rows")))


def as_of_monthly_spend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly curated spend per property and category as known at load time ``as_of``.

    By default ``as_of`` is the latest load time, which restates the current view.
    """
    bookings = read_table(spark, data_dir, "bookings")
    if as_of is None:
        known = bookings
    else:
        known = bookings.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    stages = SpendStages(spark, data_dir, bookings=cur.latest_versions(known))
    curated = stages.curated
    return (curated.groupBy(clean_text("property_name").alias("property_name"),
                            "category_standard",
                            F.last_day("booking_date").alias("booking_month"))
            .agg(series.money_sum().alias("gross_amount")))
