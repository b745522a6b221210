"""The stages of the spend jobs over one folder of input tables, built lazily.

Each property is a DataFrame; nothing runs until a job writes or collects. Jobs compose
these stages and add their own sinks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators import curate as cur
from spendcast.operators import resample, series
from spendcast.schemas import SERIES_KEYS
from spendcast.config import new_run_dir, shared_root
from spendcast.sources.tables import Inputs


class SpendStages:
    """Curation, series selection and resampling of the bookings in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = False,
                 bookings: DataFrame | None = None, curated: DataFrame | None = None):
        self.spark = spark
        shared_root(spark)
        self.inputs = Inputs(spark, data_dir)
        self.strict = strict
        self._bookings = bookings
        self._curated = curated

    def materialise(self, df: DataFrame, name: str) -> DataFrame:
        """Store a frame that several later steps read, so its input is computed once.

        The frame is written as a Parquet table under the shared folder named by
        ``spark.checkpoint.dir`` and read back: the lineage is cut, the table survives the
        loss of the executors that computed it, and it is computed in a single pass.
        """
        path = new_run_dir(self.spark, "stages") + "/" + name
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def bookings(self) -> DataFrame:
        return self._bookings if self._bookings is not None else self.inputs.bookings

    # -- curation -----------------------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        return cur.typed_bookings(self.bookings, self.inputs.item_corrections)

    @cached_property
    def active_mapping(self) -> DataFrame:
        return cur.active_item_mapping(self.inputs.item_mapping)

    @cached_property
    def allowed_mapping(self) -> DataFrame:
        return cur.allowed_item_mapping(self.active_mapping, self.inputs.categories)

    @cached_property
    def curated(self) -> DataFrame:
        if self._curated is not None:
            return self._curated
        i = self.inputs
        return cur.curate(self.bookings, i.item_mapping, i.categories, i.item_corrections,
                          strict=self.strict)

    @cached_property
    def outcomes(self) -> DataFrame:
        i = self.inputs
        return cur.curate_with_rejects(self.bookings, i.item_mapping, i.categories,
                                       i.item_corrections, strict=self.strict)

    @cached_property
    def quarantine(self) -> DataFrame:
        i = self.inputs
        return cur.quarantine(self.bookings, i.item_mapping, i.categories, i.item_corrections,
                              strict=self.strict)

    # -- series -------------------------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        return self.materialise(series.daily_totals(self.curated), "daily")

    @cached_property
    def cutoff(self) -> DataFrame:
        return series.spend_cutoff(self.daily)

    @cached_property
    def profile(self) -> DataFrame:
        return series.activity_profile(self.daily)

    @cached_property
    def flags(self) -> DataFrame:
        return series.eligibility(self.profile)

    @cached_property
    def selected(self) -> DataFrame:
        return series.selected_series(self.flags)

    @cached_property
    def selected_daily(self) -> DataFrame:
        return series.restrict_to(self.daily, self.selected)

    # -- resampling ---------------------------------------------------------------------
    @cached_property
    def gap_filled(self) -> DataFrame:
        return resample.gap_filled_daily(self.selected_daily, self.cutoff)

    @cached_property
    def weekly(self) -> DataFrame:
        return self.materialise(resample.month_aligned_weekly(self.selected_daily, self.cutoff),
                                "weekly")

    def weekly_with_dates(self, min_dates: int = 2) -> DataFrame:
        """Series of the weekly panel with at least ``min_dates`` distinct weekly dates."""
        counts = (self.weekly.groupBy(*SERIES_KEYS)
                  .agg(F.count_distinct("booking_date").alias("n_dates"))
                  .where(F.col("n_dates") >= min_dates).select(*SERIES_KEYS))
        return counts
