"""Incremental and restartable jobs over batches of bookings or series.

All of them share one commit protocol (``BatchLog``). A batch writes its output into its
own folder, replacing whatever an interrupted attempt left there, and only then appends a
row to the commit log. Readers see committed batches only, so a stop at any point loses
nothing that was committed and a retried batch never adds duplicates. A restarted job
skips committed batches.

* ``IncrementalCuration`` curates bookings in batches of load time (append only).
* ``UpsertCuration`` merges each load batch by ``entry_id``: the current table holds, per
  booking line, the curated rows of its latest loaded version (merge on read, so a batch
  writes only its own rows).
* ``ResumableForecast`` fits the per-series model bucket by bucket of series.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from spendcast import schemas
from spendcast.config import new_run_dir
from spendcast.operators import curate as cur
from spendcast.operators import fanout, forecast
from spendcast.operators.models import SeriesModel
from spendcast.operators.series import money_sum
from spendcast.plans.curation_jobs import wide_schema
from spendcast.plans.forecast_jobs import (LINEAR_TREND, ForecastResult, SeriesPanels,
                                           forecast_from_fits)
from spendcast.schemas import SERIES_KEYS
from spendcast.sources import sinks
from spendcast.sources.tables import Inputs

# Commit-log keys of compacted snapshots of the upserted table.
SNAPSHOT_PREFIX = "snapshot-"

COMMIT_SCHEMA = StructType([StructField("batch", StringType()),
                            StructField("committed_at", TimestampType())])


class BatchLog:
    """Commit log of the batches of one job under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir}/commits"

    def committed(self) -> set[str]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path).collect()
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return set()
            raise
        return {r["batch"] for r in rows}

    def commit(self, batch: str) -> None:
        row = self.spark.createDataFrame([(batch,)], "batch string") \
            .select("batch", F.current_timestamp().alias("committed_at"))
        row.coalesce(1).write.mode("append").parquet(self.path)


# Sorts before every load time written in full.
BEGINNING = "0001-01-01 00:00:00.000000"
# How far before the last committed load time late lines are looked for.
LOOK_BACK_DAYS = 31


def _load_time(text: str) -> F.Column:
    return F.lit(text).cast("timestamp_ntz")


def load_batches(bookings: DataFrame, unit: str, after: str = BEGINNING) -> list[str]:
    """Batch keys for the lines loaded later than ``after``, in load order.

    A batch spans the load times above the previous batch's last one up to its own last one;
    its key names both. ``unit`` (of ``date_trunc``) only limits how much one batch takes, so
    lines that arrive later in a period already processed make a new batch. The list is
    bounded by the time span of the loads, not by the number of rows.
    """
    last = F.date_format(F.max("loaded_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    ends = bookings.where(F.col("loaded_at") > _load_time(after)) \
        .groupBy(F.date_trunc(unit, "loaded_at")).agg(last.alias("last")).collect()
    marks = [after, *sorted(r["last"] for r in ends)]
    return [f"{low}_{high}" for low, high in zip(marks, marks[1:])]


def _last_load(keys: set[str]) -> str:
    """The latest load time that the committed batches cover."""
    return max((k.split("_")[1] for k in keys if not k.startswith(SNAPSHOT_PREFIX)),
               default=BEGINNING)


def _in_batch(key: str) -> F.Column:
    low, high = key.split("_")
    return (F.col("loaded_at") > _load_time(low)) & (F.col("loaded_at") <= _load_time(high))


def _batch_folder(root: str, key: str) -> str:
    return f"{root}/batch={key.replace(' ', 'T').replace(':', '-')}"


def _covered(bookings: DataFrame, last: str, days: int | None) -> DataFrame:
    """Lines with a load time up to ``last``, of the last ``days`` before it (None: all)."""
    loaded, end = F.col("loaded_at"), _load_time(last)
    known = bookings.where(loaded <= end)
    return known if days is None else known.where(loaded > end - F.expr(f"interval {int(days)} days"))


def _late_key(last: str) -> str:
    """Key of a batch of late lines; it covers no load time that was not covered before."""
    return f"late-{uuid.uuid4().hex}_{last}"


class IncrementalCuration:
    """Curation of bookings in load-time batches, resumable after a stop.

    ``bookings`` replaces the bookings of ``data_dir``. Lines that were delivered late, with a load
    time that a committed batch covers, are taken in if it lies up to ``look_back_days`` before the
    last one; ``late_lines(None)`` lists older ones.
    """

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, unit: str = "year",
                 bookings: DataFrame | None = None, look_back_days: int = LOOK_BACK_DAYS):
        self.spark = spark
        self.look_back_days = look_back_days
        self.inputs = Inputs(spark, data_dir)
        self._bookings = bookings
        self.state_dir = state_dir
        self.unit = unit
        self.log = BatchLog(spark, state_dir)

    @property
    def bookings(self) -> DataFrame:
        """Read anew by every run, so files added since are seen."""
        return self.inputs.bookings if self._bookings is None else self._bookings

    def run(self, max_batches: int | None = None) -> int:
        """Process late lines, then those loaded since the last committed batch, in load order.

        At most ``max_batches`` this call; returns the number of batches processed.
        """
        bookings = self.bookings
        last = _last_load(self.log.committed())
        pending = load_batches(bookings, self.unit, last)
        processed = 0
        if last != BEGINNING and max_batches != 0:
            late = self.late_lines(self.look_back_days)
            if late.limit(1).count():
                self._take_in(_late_key(last), late)
                processed += 1
        for key in pending:
            if max_batches is not None and processed >= max_batches:
                break
            self._take_in(key, bookings.where(_in_batch(key)))
            processed += 1
        return processed

    def _take_in(self, key: str, lines: DataFrame) -> None:
        i = self.inputs
        outcomes = cur.curate_with_rejects(lines, i.item_mapping, i.categories, i.item_corrections)
        sinks.write_outcomes(outcomes, _batch_folder(f"{self.state_dir}/outcomes", key), "overwrite", batch=True)
        self.log.commit(key)

    def late_lines(self, days: int | None) -> DataFrame:
        """Lines with a covered load time that no committed batch took in, of the last ``days`` (None: all).

        Lines are told apart by id and load time; of copies, those beyond the number taken in are late.
        """
        last = _last_load(self.log.committed())
        keys = ["entry_id", "loaded_at"]
        outcomes = self._committed_outcomes().select(
            *[F.coalesce(k, cur.RAW_PREFIX + k).alias(k) for k in keys],
            F.struct("item_name_standard", "category_standard", "category_id_standard").alias("mapping"))
        # a line has one row per mapping
        taken = _covered(outcomes, last, days).groupBy(*[F.col(k).alias("_" + k) for k in keys]).agg(
            (F.count(F.lit(1)) / F.count_distinct("mapping")).alias("_taken"))
        copy = F.row_number().over(Window.partitionBy(*keys).orderBy("entry_id"))
        lines = _covered(self.bookings, last, days).withColumn("_copy", copy)
        same = (lines["entry_id"] == taken["_entry_id"]) & (lines["loaded_at"] == taken["_loaded_at"])
        return lines.join(taken, same, "left").where(F.col("_copy") > F.coalesce("_taken", F.lit(0))).select(*self.bookings.columns)

    def _committed_outcomes(self, batches: list[str] | None = None) -> DataFrame:
        keys = sorted(self.log.committed() if batches is None else batches)
        if not keys:
            return self.spark.createDataFrame([], wide_schema()).withColumns(
                {c: F.lit(None).cast("string") for c in ("outcome", "batch")})
        paths = [_batch_folder(f"{self.state_dir}/outcomes", k) for k in keys]
        schema = StructType(wide_schema().fields + [StructField("outcome", StringType())])
        return self.spark.read.schema(schema).option("basePath", f"{self.state_dir}/outcomes") \
            .parquet(*paths)

    def batches(self) -> DataFrame:
        """What each committed batch added to the curated table and to the quarantine.

        One row per batch: ``loaded_until`` (its last load time), ``curated_rows``,
        ``gross_amount`` (null amounts add nothing) and ``quarantined_rows``.
        """
        loaded = F.coalesce("loaded_at", F.col(cur.RAW_PREFIX + "loaded_at"))
        accepted = F.col("outcome") == "curated"
        return self._committed_outcomes().groupBy("batch").agg(
            F.max(loaded).alias("loaded_until"), F.count_if(accepted).alias("curated_rows"),
            money_sum().alias("gross_amount"), F.count_if(~accepted).alias("quarantined_rows")).drop("batch")

    def curated(self, batches: list[str] | None = None) -> DataFrame:
        """Curated rows of the committed ``batches`` (None: all)."""
        return cur.curated_part(self._committed_outcomes(batches))

    def quarantine(self) -> DataFrame:
        return cur.quarantine_part(self._committed_outcomes())


class UpsertCuration:
    """Curated table maintained by merging load batches by ``entry_id``.

    ``bookings`` replaces the bookings of ``data_dir``. Late lines are taken in as by
    ``IncrementalCuration``; a late version counts only if no later one of its line is known.
    """

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, unit: str = "year",
                 bookings: DataFrame | None = None, look_back_days: int = LOOK_BACK_DAYS):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self._bookings = bookings
        self.look_back_days = look_back_days
        self.state_dir = state_dir
        self.unit = unit
        self.log = BatchLog(spark, state_dir)

    def apply(self, key: str) -> None:
        """Merge one load batch; re-applying a merged batch changes nothing."""
        self._merge(key, self.bookings.where(_in_batch(key)))

    @property
    def bookings(self) -> DataFrame:
        return self.inputs.bookings if self._bookings is None else self._bookings

    def late_lines(self, days: int | None) -> DataFrame:
        """Line versions with a covered load time that no committed batch took in, of the last ``days`` (None: all)."""
        last = _last_load(self.log.committed())
        lines = _covered(self.bookings, last, days)
        latest = self._current_versions()
        if latest is None:
            return lines
        latest = latest.withColumnRenamed("entry_id", "_entry_id")
        known = (lines["entry_id"] == latest["_entry_id"]) & (lines["loaded_at"] <= latest["_latest"])
        return lines.join(latest, known, "left_anti")

    def _merge(self, key: str, lines: DataFrame) -> None:
        i = self.inputs
        batch = cur.latest_versions(lines)
        outcomes = cur.curate_with_rejects(batch, i.item_mapping, i.categories,
                                           i.item_corrections)
        sinks.write_outcomes(outcomes, _batch_folder(f"{self.state_dir}/outcomes", key), "overwrite")
        batch.select("entry_id", "loaded_at").write.mode("overwrite") \
            .parquet(_batch_folder(f"{self.state_dir}/versions", key))
        self.log.commit(key)

    def run(self, max_batches: int | None = None) -> int:
        last, late = _last_load(self.log.committed()), 0
        pending = load_batches(self.bookings, self.unit, last)
        if last != BEGINNING and max_batches != 0:
            lines = self.late_lines(self.look_back_days)
            late = lines.limit(1).count()
            if late:
                self._merge(_late_key(last), lines)
        if max_batches is not None:
            pending = pending[:max_batches - late]
        for key in pending:
            self.apply(key)
        return late + len(pending)

    def _snapshot_folder(self, key: str) -> str:
        return f"{self.state_dir}/snapshots/{key}"

    def _paths(self, kind: str) -> list[str]:
        """Folders holding the current rows: the latest snapshot and the batches after it."""
        committed = self.log.committed()
        snapshots = sorted(k for k in committed if k.startswith(SNAPSHOT_PREFIX))
        keys = sorted(k for k in committed if not k.startswith(SNAPSHOT_PREFIX))
        paths = []
        if snapshots:
            folder = self._snapshot_folder(snapshots[-1])
            covered = {r["batch"] for r in
                       self.spark.read.schema("batch string").parquet(f"{folder}/covered")
                       .collect()}
            keys = [k for k in keys if k not in covered]
            paths.append(f"{folder}/{kind}")
        return paths + [_batch_folder(f"{self.state_dir}/{kind}", k) for k in keys]

    def _read(self, kind: str, schema: StructType) -> DataFrame | None:
        paths = self._paths(kind)
        if not paths:
            return None
        # Each folder is a table root of its own (its partitions are the outcomes).
        parts = [self.spark.read.schema(schema).parquet(p) for p in paths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def compact(self) -> str:
        """Write the current table as a snapshot, so later reads skip the batches it covers.

        The snapshot holds the current outcomes and the latest load time of every line; it
        becomes visible only when it is committed, and reading it gives the same rows as
        reading the batches it covers.
        """
        committed = self.log.committed()
        batches = sorted(k for k in committed if not k.startswith(SNAPSHOT_PREFIX))
        count = sum(1 for k in committed if k.startswith(SNAPSHOT_PREFIX))
        key = f"{SNAPSHOT_PREFIX}{count + 1:06d}"
        folder = self._snapshot_folder(key)
        current = self._current_outcomes()
        if current is None:
            return key
        sinks.write_outcomes(current, f"{folder}/outcomes", "overwrite")
        self._current_versions().select("entry_id", F.col("_latest").alias("loaded_at")) \
            .write.mode("overwrite").parquet(f"{folder}/versions")
        self.spark.createDataFrame([(k,) for k in batches], "batch string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{folder}/covered")
        self.log.commit(key)
        return key

    def _current_versions(self) -> DataFrame | None:
        versions = self._read("versions", StructType([
            StructField("entry_id", schemas.BOOKINGS["entry_id"].dataType),
            StructField("loaded_at", schemas.BOOKINGS["loaded_at"].dataType)]))
        if versions is None:
            return None
        return versions.groupBy("entry_id").agg(F.max("loaded_at").alias("_latest"))

    def _current_outcomes(self) -> DataFrame | None:
        schema = StructType(wide_schema().fields + [StructField("outcome", StringType())])
        outcomes = self._read("outcomes", schema)
        latest = self._current_versions()
        if outcomes is None:
            return None
        loaded = F.coalesce(F.col("loaded_at"), F.col(cur.RAW_PREFIX + "loaded_at"))
        entry = F.coalesce(F.col("entry_id"), F.col(cur.RAW_PREFIX + "entry_id"))
        keyed = outcomes.withColumn("_entry", entry).withColumn("_loaded", loaded)
        joined = keyed.join(latest, (keyed["_entry"] == latest["entry_id"])
                            & (keyed["_loaded"] == latest["_latest"]), "left_semi")
        return joined.drop("_entry", "_loaded")

    def curated(self) -> DataFrame:
        current = self._current_outcomes()
        if current is None:
            return self.spark.createDataFrame([], schemas.CURATED)
        return cur.curated_part(current)

    def quarantine(self) -> DataFrame:
        current = self._current_outcomes()
        if current is None:
            return self.spark.createDataFrame([], schemas.BOOKINGS).withColumn(
                "reason", F.lit(None).cast("string"))
        return cur.quarantine_part(current)


class ResumableForecast:
    """The forecast fan-out in buckets of series, committed one bucket at a time.

    Every series falls in exactly one bucket (a hash of its four keys), so after all
    buckets are committed every series has been fitted once.
    """

    def __init__(self, spark: SparkSession, panels: SeriesPanels, state_dir: str,
                 model: SeriesModel = LINEAR_TREND, buckets: int = 4):
        self.spark = spark
        self.panels = panels
        self.state_dir = state_dir
        self.model = model
        self.buckets = buckets
        self.log = BatchLog(spark, state_dir)
        self._inputs = f"{state_dir}/model_input"

    def _bucket(self) -> F.Column:
        keys = [F.coalesce(F.col(k), F.lit("\u0000")) for k in SERIES_KEYS]
        return F.pmod(F.xxhash64(*keys, *[F.col(k).isNull() for k in SERIES_KEYS]),
                      F.lit(self.buckets)).cast("int")

    def _stage_inputs(self) -> None:
        """Write the model input once, partitioned by bucket, so each bucket reads its part."""
        if "inputs" in self.log.committed():
            return
        gathered = fanout.series_rows(forecast.model_input(self.panels.weekly), SERIES_KEYS)
        gathered.withColumn("bucket", self._bucket()).write.mode("overwrite").partitionBy("bucket").parquet(self._inputs)
        self.log.commit("inputs")

    def run(self, max_buckets: int | None = None) -> int:
        self._stage_inputs()
        done = self.log.committed()
        pending = [b for b in range(self.buckets) if f"bucket-{b}" not in done]
        if max_buckets is not None:
            pending = pending[:max_buckets]
        gathered = self.spark.read.parquet(self._inputs)
        # fits cost far more time than the size of their input suggests
        tasks = fanout.fitting_tasks(self.spark)
        for b in pending:
            fits = fanout.fit_series(gathered.where(F.col("bucket") == b).drop("bucket").repartition(tasks), self.model)
            fits.write.mode("overwrite").parquet(f"{self.state_dir}/raw/bucket={b}")
            self.log.commit(f"bucket-{b}")
        return len(pending)

    def finished(self) -> bool:
        done = self.log.committed()
        return all(f"bucket-{b}" in done for b in range(self.buckets))

    def fits(self) -> DataFrame:
        """One row per fitted series of the committed buckets."""
        done = self.log.committed()
        paths = [f"{self.state_dir}/raw/bucket={b}" for b in range(self.buckets)
                 if f"bucket-{b}" in done]
        schema = fanout.fits_schema(SERIES_KEYS)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def results(self):
        return forecast_from_fits(self.fits(), self.panels)

    def write_outputs(self, out_dir: str, failures_mode: str = "overwrite") -> ForecastResult:
        """Write predictions, actuals and failures of the committed buckets and read them back."""
        if not self.finished():
            raise RuntimeError("buckets remain to be fitted; run() the job to the end first")
        result = self.results()
        return ForecastResult(
            result.raw, result.weekly_predictions,
            sinks.write_parquet(result.predictions, f"{out_dir}/predictions", "overwrite"),
            sinks.write_parquet(result.actuals, f"{out_dir}/actuals", "overwrite"),
            sinks.write_parquet(result.failures, f"{out_dir}/failures", failures_mode))


def restart_curation_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate in load-year batches to completion, resuming from committed batches."""
    job = IncrementalCuration(spark, data_dir, new_run_dir(spark, "incremental_curation"))
    job.run()
    return job.curated()


def upsert_curated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every load-year batch by entry id and return the current curated table."""
    job = UpsertCuration(spark, data_dir, new_run_dir(spark, "upsert_curation"))
    job.run()
    return job.curated()
