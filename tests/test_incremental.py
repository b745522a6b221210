import datetime as dt
import glob
from collections import Counter

import pytest

from spendcast.operators import curate as cur
from spendcast.plans import forecast_jobs
from spendcast.plans.incremental_jobs import (IncrementalCuration, ResumableForecast,
                                              UpsertCuration, load_batches)
from spendcast.plans.stages import SpendStages
from spendcast.sources.tables import Inputs
from tests import tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_restarted_curation_equals_one_shot(spark, sf001, scratch):
    state = scratch + "/state"
    assert IncrementalCuration(spark, sf001, state).run(max_batches=1) == 1
    # A second process restarts on the same state and finishes the rest.
    job = IncrementalCuration(spark, sf001, state)
    job.run(max_batches=1)
    job = IncrementalCuration(spark, sf001, state)
    job.run()
    assert job.run() == 0
    expected = SpendStages(spark, sf001).curated
    assert rows(job.curated()) == rows(expected)
    assert rows(job.quarantine()) == rows(SpendStages(spark, sf001).quarantine)


def test_all_cores_curate_a_batch_whose_lines_lie_in_a_few_files(spark, sf001, scratch):
    bookings = Inputs(spark, sf001).bookings
    bookings.repartition(32).write.parquet(scratch + "/bookings")
    stored = spark.read.schema(bookings.schema).parquet(scratch + "/bookings")
    job = IncrementalCuration(spark, sf001, scratch + "/state", bookings=stored)
    job.run(max_batches=1)
    files = glob.glob(scratch + "/state/outcomes/*/outcome=curated/*.parquet")
    assert len(files) > 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_upsert_equals_curation_of_latest_versions_and_repeats_are_no_ops(spark, sf001,
                                                                          scratch):
    state = scratch + "/state"
    job = UpsertCuration(spark, sf001, state)
    keys = load_batches(job.inputs.bookings, job.unit)
    job.run(max_batches=2)
    job.apply(keys[0])
    job.apply(keys[1])
    UpsertCuration(spark, sf001, state).run()
    i = Inputs(spark, sf001)
    expected = cur.curate(cur.latest_versions(i.bookings), i.item_mapping, i.categories,
                          i.item_corrections)
    assert rows(UpsertCuration(spark, sf001, state).curated()) == rows(expected)


def test_compacted_upsert_reads_the_same_table(spark, sf001, scratch):
    state = scratch + "/state"
    job = UpsertCuration(spark, sf001, state)
    keys = load_batches(job.inputs.bookings, job.unit)
    job.run(max_batches=2)
    job.compact()
    job.apply(keys[1])          # a batch already covered by the snapshot, applied again
    job.run(max_batches=1)
    job.compact()
    UpsertCuration(spark, sf001, state).run()
    i = Inputs(spark, sf001)
    latest = cur.latest_versions(i.bookings)
    expected = cur.curate(latest, i.item_mapping, i.categories, i.item_corrections)
    final = UpsertCuration(spark, sf001, state)
    assert rows(final.curated()) == rows(expected)
    rejected = cur.quarantine(latest, i.item_mapping, i.categories, i.item_corrections)
    assert rows(final.quarantine()) == rows(rejected)


def test_resumed_forecast_equals_uninterrupted_run(spark, sf001, scratch):
    panels = forecast_jobs.prepare_panels(spark, sf001, scratch + "/panels")
    first = ResumableForecast(spark, panels, scratch + "/state", buckets=3)
    first.run(max_buckets=1)
    assert not first.finished()
    job = ResumableForecast(spark, panels, scratch + "/state", buckets=3)
    job.run()
    assert job.finished()
    resumed = job.results()
    whole = forecast_jobs.forecast_from_raw(
        forecast_jobs.fanout.fan_out(forecast_jobs.forecast.model_input(panels.weekly),
                                     forecast_jobs.LINEAR_TREND), panels)

    def rounded(df):
        return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                       for r in df.collect())

    assert rounded(resumed.predictions) == rounded(whole.predictions)
    assert rows(resumed.actuals) == rows(whole.actuals)
    assert rows(resumed.failures) == rows(whole.failures)


def growing_tables(spark, folder):
    """Made-up purchasing data: one mapped item, and bookings loaded in January 2025."""
    tables.mapping(spark, [("milk", "milk", "Dairy", "11111", "0")]).write.parquet(f"{folder}/item_mapping.parquet")
    tables.categories(spark, ["11111"]).write.parquet(f"{folder}/categories.parquet")
    tables.corrections(spark).write.parquet(f"{folder}/item_corrections.parquet")
    load(spark, folder, [(1, "2025-01-02", 5, dt.datetime(2025, 1, 3)), (2, "2025-01-04", 6, dt.datetime(2025, 1, 5))])


def load(spark, folder, lines):
    rows = [(i, day, amount, "H", "milk", "K", loaded) for i, day, amount, loaded in lines]
    tables.bookings(spark, rows).write.mode("append").parquet(f"{folder}/bookings.parquet")


@pytest.mark.parametrize("job_type", [IncrementalCuration, UpsertCuration])
def test_lines_loaded_later_in_a_processed_year_are_taken_in(spark, scratch, job_type):
    growing_tables(spark, scratch)
    state = scratch + "/state"
    assert job_type(spark, scratch, state).run() == 1
    load(spark, scratch, [(3, "2025-02-01", 7, dt.datetime(2025, 2, 2))])
    job = job_type(spark, scratch, state)
    assert job.run() == 1 and job.run() == 0
    if job_type is UpsertCuration:
        job.compact()
    load(spark, scratch, [(4, "2025-02-03", 8, dt.datetime(2025, 2, 4)), (4, "2025-02-03", 9, dt.datetime(2025, 2, 5))])
    job.run()
    amounts = sorted(int(r.gross_amount) for r in job.curated().collect())
    assert amounts == ([5, 6, 7, 9] if job_type is UpsertCuration else [5, 6, 7, 8, 9])


def test_stored_panels_finish_a_forecast_without_the_bookings(spark, sf001, scratch):
    panels = forecast_jobs.prepare_panels(spark, sf001, f"{scratch}/panels")
    ResumableForecast(spark, panels, f"{scratch}/state").run(max_buckets=1)
    job = ResumableForecast(spark, forecast_jobs.open_panels(spark, f"{scratch}/panels"), f"{scratch}/state")
    assert job.run() == job.buckets - 1
    got = job.write_outputs(f"{scratch}/outputs").predictions
    assert rows(got) == rows(forecast_jobs.linear_trend_forecast(spark, sf001))


def test_batches_report_what_each_load_added(spark, sf001, scratch):
    bookings = Inputs(spark, sf001).bookings
    early = bookings.where("loaded_at < timestamp_ntz'2023-05-01'")
    IncrementalCuration(spark, sf001, scratch + "/state", bookings=early).run()
    job = IncrementalCuration(spark, sf001, scratch + "/state")
    job.run()
    added = job.batches().collect()
    assert sum(r.curated_rows for r in added) == job.curated().count() == SpendStages(spark, sf001).curated.count()
    assert sum(r.quarantined_rows for r in added) == job.quarantine().count()
    assert early.agg({"loaded_at": "max"}).first()[0] in {r.loaded_until for r in added}
