"""Usual booking amounts that stay up to date with each load, without reading earlier ones again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendcast.config import new_run_dir
from spendcast.operators import typical
from spendcast.plans.incremental_jobs import BatchLog, IncrementalCuration


class TypicalAmounts:
    """Stored amount summaries of the batches that ``curation`` has committed.

    Each refresh writes a new version of the summaries and the names of the batches it took in.
    Both become visible when the version is committed, so a stopped refresh counts nothing twice.
    """

    def __init__(self, spark: SparkSession, curation: IncrementalCuration, state_dir: str):
        self.spark = spark
        self.curation = curation
        self.state_dir = state_dir
        self.log = BatchLog(spark, state_dir)

    def _folders(self, name: str) -> list[str]:
        return [f"{self.state_dir}/{name}/{version}" for version in sorted(self.log.committed())]

    def _taken_in(self) -> set[str]:
        folders = self._folders("batches")
        return {r["batch"] for r in self.spark.read.schema("batch string").parquet(*folders).collect()} if folders else set()

    def summaries(self) -> DataFrame:
        latest = self._folders("summaries")[-1:]
        return self.spark.read.schema(typical.SUMMARY).parquet(*latest) if latest else self.spark.createDataFrame([], typical.SUMMARY)

    def refresh(self) -> int:
        """Merge the batches committed since the last refresh; returns their number."""
        new = sorted(self.curation.log.committed() - self._taken_in())
        if not new:
            return 0
        version = f"{len(self.log.committed()) + 1:06d}-{uuid.uuid4().hex}"
        loaded = typical.summarised(self.curation.curated(new))
        typical.merged(self.summaries().unionByName(loaded)).write.parquet(f"{self.state_dir}/summaries/{version}")
        self.spark.createDataFrame([(b,) for b in new], "batch string").write.parquet(f"{self.state_dir}/batches/{version}")
        self.log.commit(version)
        return len(new)

    def ranges(self) -> DataFrame:
        return typical.typical_range(self.summaries())


def typical_booking_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual range of amounts per category and year, merged from one load year after the other."""
    run = new_run_dir(spark, "typical_booking_amounts")
    curation = IncrementalCuration(spark, data_dir, f"{run}/curation")
    amounts = TypicalAmounts(spark, curation, f"{run}/amounts")
    while curation.run(max_batches=1):
        amounts.refresh()
    return amounts.ranges()
