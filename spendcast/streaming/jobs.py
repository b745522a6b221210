"""Structured Streaming versions of curation, daily totals and the latest-version table.

Every query reads booking lines as a stream (for example new export files landing in a
folder, read in arrival order) with the static lookup tables, and checkpoints its progress
so a stopped query resumes where it stopped. Sinks that write per micro-batch do so into a
folder named by the batch id, replacing what an interrupted attempt of the same batch left
there; together with the checkpoint this writes every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spendcast import schemas
from spendcast.functions.text import clean_text
from spendcast.operators import curate as cur
from spendcast.plans.curation_jobs import wide_schema
from spendcast.schemas import SERIES_KEYS
from spendcast.sources import sinks
from spendcast.sources.tables import Inputs


def booking_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
                   ) -> DataFrame:
    """Booking lines arriving as Parquet files in ``landing_dir``, oldest file first.

    A micro-batch takes all files that wait, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schemas.BOOKINGS).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- curated and quarantined rows ---------------------------------------------------------
def curate_stream(stream: DataFrame, inputs: Inputs, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Curate each micro-batch; curated and quarantined rows go to two outputs."""
    mapping, categories, corrections = (inputs.item_mapping, inputs.categories,
                                        inputs.item_corrections)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = cur.curate_with_rejects(batch, mapping, categories, corrections)
        sinks.write_outcomes(outcomes, f"{out_dir}/batches/batch_id={batch_id}", "overwrite")

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


def _batches(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType(wide_schema().fields + [StructField("batch_id", LongType()),
                                                 StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/batches")


def streamed_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    return cur.curated_part(_batches(spark, out_dir))


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return cur.quarantine_part(_batches(spark, out_dir))


# -- per-series daily totals with late rows ------------------------------------------------
def daily_totals_stream(stream: DataFrame, inputs: Inputs, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running daily totals per series; every micro-batch emits the days it changed.

    The aggregation state (one running sum per series and day) lives in the checkpoint, so
    a late row updates its old day. There is no watermark, because late rows of any age
    must count; the state is bounded by series times days, not by rows.
    """
    curated = cur.curate(stream, inputs.item_mapping, inputs.categories,
                         inputs.item_corrections)
    totals = curated.groupBy(*SERIES_KEYS, "booking_date") \
        .agg(F.sum("gross_amount").alias("gross_amount"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{out_dir}/updates/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now)


def streamed_daily_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current value of every series and day: its update from the latest batch."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.groupBy(*SERIES_KEYS, "booking_date") \
        .agg(F.max_by("gross_amount", "batch_id").alias("gross_amount"))
    return latest.select(*SERIES_KEYS, "booking_date",
                         F.coalesce("gross_amount", F.lit(0)).cast(schemas.MONEY)
                         .alias("gross_amount"))


# -- latest version of every booking line --------------------------------------------------
def latest_versions_stream(stream: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch by ``entry_id``: a later ``loaded_at`` replaces the row.

    Each batch stores the latest version of each of its lines; reading the table keeps,
    per line, the version with the greatest load time over all batches (merge on read).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cur.latest_versions(batch).write.mode("overwrite") \
            .parquet(f"{out_dir}/versions/batch_id={batch_id}")

    return _start(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now)


_VERSIONS_SCHEMA = StructType(schemas.BOOKINGS.fields + [StructField("batch_id", LongType())])
_COVERED_SCHEMA = "covered_batch_id long, snapshot int"


def _latest_snapshot(spark: SparkSession, out_dir: str):
    """The newest committed snapshot as ``(folder, covered batch id)``, or None."""
    try:
        markers = spark.read.schema(_COVERED_SCHEMA).parquet(f"{out_dir}/snapshot_log") \
            .orderBy(F.desc("snapshot")).limit(1).collect()
    except Exception as exc:  # no snapshot yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if not markers:
        return None
    return f"{out_dir}/snapshots/{markers[0]['snapshot']:06d}", markers[0]["covered_batch_id"]


def streamed_latest_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every line: the newest snapshot and the batches after it."""
    versions = spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{out_dir}/versions")
    snapshot = _latest_snapshot(spark, out_dir)
    if snapshot is not None:
        folder, covered = snapshot
        versions = versions.where(F.col("batch_id") > covered) \
            .select(*schemas.RAW_BOOKING_COLUMNS) \
            .unionByName(spark.read.schema(schemas.BOOKINGS).parquet(folder))
    return cur.latest_versions(versions.select(*schemas.RAW_BOOKING_COLUMNS))


def compact_latest_versions(spark: SparkSession, out_dir: str) -> int:
    """Snapshot the latest-version table so reads skip the batches written so far.

    May run while the stream is running: a batch is covered when its id is at most the
    largest id seen now, and a covered batch that is retried later writes the same rows,
    which the read keeps once. The snapshot is used only after its log row is written.
    Returns the snapshot number.
    """
    ids = spark.read.schema(_VERSIONS_SCHEMA).parquet(f"{out_dir}/versions") \
        .agg(F.max("batch_id")).first()[0]
    previous = _latest_snapshot(spark, out_dir)
    number = 1 if previous is None else int(previous[0].rsplit("/", 1)[1]) + 1
    if ids is None:
        return number - 1
    folder = f"{out_dir}/snapshots/{number:06d}"
    current = streamed_latest_versions(spark, out_dir)
    current.write.mode("overwrite").parquet(folder)
    spark.createDataFrame([(int(ids), number)], _COVERED_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{out_dir}/snapshot_log")
    return number


# -- event-time monthly spend with a lateness allowance -----------------------------------
def watermarked_monthly_stream(stream: DataFrame, inputs: Inputs, out_dir: str,
                               checkpoint: str, lateness: str = "45 days",
                               available_now: bool = True) -> StreamingQuery:
    """Monthly curated spend per property and category, closed after ``lateness``.

    The event time of a row is the last day of its booking month, up to 30 days after the
    booking itself, so the watermark stays ``lateness`` and 31 days behind the latest event
    time. No row is dropped while the newest booking day is within ``lateness`` of the end of
    its month. A month is emitted once the watermark passes its last day; rows of a month
    already closed are dropped. Output rows are appended to a Parquet folder.
    """
    curated = cur.curate(stream, inputs.item_mapping, inputs.categories,
                         inputs.item_corrections)
    monthly = (curated
               .withColumn("month_end", F.to_timestamp(F.last_day("booking_date")))
               .withWatermark("month_end", f"{lateness} 31 days")
               .groupBy(clean_text("property_name").alias("property_name"),
                        "category_standard", "month_end")
               .agg(F.sum("gross_amount").alias("gross_amount"),
                    F.count(F.lit(1)).alias("rows"))
               .select("property_name", "category_standard",
                       F.to_date("month_end").alias("booking_month"),
                       F.coalesce("gross_amount", F.lit(0)).cast(schemas.MONEY)
                       .alias("gross_amount"), "rows"))
    writer = monthly.writeStream.outputMode("append").format("parquet") \
        .option("path", f"{out_dir}/monthly")
    return _start(writer, checkpoint, available_now)
