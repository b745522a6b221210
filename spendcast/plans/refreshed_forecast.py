"""A stored forecast that is brought up to date by fitting only the series that changed."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.models import SeriesModel
from spendcast.operators.series import join_series, restrict_to
from spendcast.plans.forecast_jobs import LINEAR_TREND, SeriesPanels, forecast_from_fits, store_fits
from spendcast.plans.incremental_jobs import BatchLog
from spendcast.schemas import SERIES_KEYS
from spendcast.sources import sinks

KEYS = ", ".join(f"{k} string" for k in SERIES_KEYS)
SCHEMAS = {
    "series": f"{KEYS}, weeks string, refitted boolean",
    "predictions": f"{KEYS}, booking_date date, earlier_predicted double, predicted double, refitted boolean",
    "failures": f"{KEYS}, model string, error string",
}


def week_hashes(weekly: DataFrame) -> DataFrame:
    """One row per series with a hash of all its weekly rows; a series is as long as its weeks."""
    rows = F.array_sort(F.collect_list(F.struct("source_month", "booking_date", "gross_amount")))
    return weekly.groupBy(*SERIES_KEYS).agg(F.sha2(F.to_json(rows), 256).alias("weeks"))


class StoredForecast:
    """Monthly predictions of one model under ``state_dir``, with a hash of the weeks behind each series.

    A refresh writes a whole new version, which becomes visible when it is committed. Series that are
    no longer selected leave the table. Series that failed are tried again once their weeks change.
    """

    def __init__(self, spark: SparkSession, state_dir: str, model: SeriesModel = LINEAR_TREND):
        self.spark = spark
        self.state_dir = state_dir
        self.model = model
        self.log = BatchLog(spark, state_dir)

    def _latest(self, name: str) -> DataFrame:
        versions = sorted(self.log.committed())
        if not versions:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.state_dir}/{versions[-1]}/{name}")

    def predictions(self) -> DataFrame:
        """The forecast, what the version before said, and whether the series was fitted since."""
        return self._latest("predictions")

    def failures(self) -> DataFrame:
        return self._latest("failures")

    def refresh(self, panels: SeriesPanels) -> int:
        """Fit the series of ``panels`` that are new or have other weeks than before; returns their number."""
        folder = f"{len(self.log.committed()) + 1:06d}-{uuid.uuid4().hex}"
        path = f"{self.state_dir}/{folder}"
        before = self._latest("series").select(*SERIES_KEYS, F.col("weeks").alias("_before"))
        known = join_series(week_hashes(panels.weekly), before, how="left")
        series = sinks.write_parquet(known.select(
            *SERIES_KEYS, "weeks", (~F.col("weeks").eqNullSafe(F.col("_before"))).alias("refitted")), f"{path}/series", "error")
        changed, same = series.where("refitted"), series.where("not refitted")

        current = replace(panels, weekly=restrict_to(panels.weekly, changed))
        fitted = forecast_from_fits(store_fits(current, self.model, f"{path}/raw"), panels)
        columns = [*SERIES_KEYS, "booking_date", "predicted"]
        earlier = self.predictions().select(*columns)
        current = fitted.predictions.select(*columns, F.lit(True).alias("refitted")).unionByName(
            restrict_to(earlier, same).withColumn("refitted", F.lit(False)))
        compared = join_series(current, earlier.withColumnRenamed("predicted", "earlier_predicted"), [*SERIES_KEYS, "booking_date"], "left")
        compared.select(*SERIES_KEYS, "booking_date", "earlier_predicted", "predicted", "refitted").write.parquet(f"{path}/predictions")
        failed = fitted.failures.select(*SERIES_KEYS, "model", "error")
        failed.unionByName(restrict_to(self.failures(), same)).write.parquet(f"{path}/failures")
        self.log.commit(folder)
        return changed.count()
