"""A stream that reports when series start or stop being regular enough to forecast.

Each micro-batch stores what later batches need of every series under ``state``, at most a few
booking days per series beside those loaded on the day still open, and the changes it found
under ``changes``. Both go to a folder named by the batch id. A batch that is run again after a
stop reads the state before it and replaces its own folders, so no change is lost or doubled.
Only the newest state is read; older ones can be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.operators import curate as cur
from spendcast.operators.status import (ARRIVALS_SCHEMA, first_arrivals, needed_arrivals,
                                        status_changes)
from spendcast.schemas import SERIES_KEYS
from spendcast.sources.tables import Inputs

_CHANGES_SCHEMA = (", ".join(f"{k} string" for k in SERIES_KEYS)
                   + ", changed_on date, selected boolean, last_date date, day_over boolean, batch_id long")


def series_status_stream(stream: DataFrame, inputs: Inputs, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Follow the bookings in load order and store every change of a series' selection.

    The latest load day seen is still open: its changes are stored as preliminary and worked out
    again with the next batch. A line that comes with an earlier load day than the open one
    counts from the open day on, since reported days stay as they are.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        curated = cur.curate(batch, inputs.item_mapping, inputs.categories, inputs.item_corrections)
        arrivals = curated.select(*SERIES_KEYS, "booking_date", F.to_date("loaded_at").alias("load_day"))
        open_day = None
        if batch_id > 0:
            before = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{out_dir}/state/batch_id={batch_id - 1}")
            open_day = before.agg(F.max("load_day")).first()[0]
        if open_day is not None:
            arrivals = (arrivals.withColumn("load_day", F.greatest("load_day", F.lit(open_day)))
                        .unionByName(needed_arrivals(before, open_day)))
        state = f"{out_dir}/state/batch_id={batch_id}"
        first_arrivals(arrivals).write.mode("overwrite").parquet(state)

        arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(state)
        newest = arrivals.agg(F.max("load_day")).first()[0]
        changes = status_changes(arrivals)
        if open_day is not None:
            changes = changes.where(F.col("changed_on") >= F.lit(open_day))
        changes.withColumn("day_over", F.col("changed_on") < F.lit(newest).cast("date")) \
            .write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_series_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """All changes so far; those of the day still open are as the newest batch left them.

    While a batch is being written, the changes of the open day can be missing.
    """
    changes = spark.read.schema(_CHANGES_SCHEMA).parquet(f"{out_dir}/changes")
    newest = (spark.read.schema(ARRIVALS_SCHEMA + ", batch_id long").parquet(f"{out_dir}/state")
              .agg(F.max("batch_id").alias("newest")))
    return (changes.crossJoin(F.broadcast(newest))
            .where(F.col("day_over") | (F.col("batch_id") == F.col("newest")))
            .select(*SERIES_KEYS, "changed_on", "selected", "last_date"))
