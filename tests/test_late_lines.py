"""Lines delivered after their load time was processed; all rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from spendcast.operators import curate as cur
from spendcast.plans.incremental_jobs import IncrementalCuration, UpsertCuration
from tests import tables


@pytest.fixture
def data_dir(spark, scratch):
    mapping = tables.mapping(spark, [("tea", "Tea", "Drinks", "11111", "0"), ("tea", "Herbs", "Food", "22222", "0")])
    for name, table in (("item_mapping", mapping), ("categories", tables.categories(spark)), ("item_corrections", tables.corrections(spark))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_late_lines_are_taken_in_once(spark, data_dir):
    def line(entry, day, amount=1, item="tea"):
        return entry, "2024-01-01", amount, "P", item, "C", dt.datetime(2024, 3, day)

    first = [line(1, 1), line(2, 9), line(2, 9), line(3, 10), line(4, 10, item="unknown")]
    late = [line(5, 10), line(2, 9), line(6, 2, item="unknown"), line(3, 5, 7), line(1, 10, 8)]
    states = [first, first + late, first + late + [line(7, 12)], first + late + [line(7, 12), (8, *line(8, 1)[1:6], dt.datetime(2023, 1, 1))]]
    for lines, batches, missed in zip(states, [1, 1, 1, 0], [0, 0, 0, 1]):
        bookings = tables.bookings(spark, lines)
        kept = bookings.where("loaded_at > '2024-01-01'")
        job = IncrementalCuration(spark, data_dir, data_dir + "/all", bookings=bookings)
        merged = UpsertCuration(spark, data_dir, data_dir + "/latest", bookings=bookings)
        assert (job.run(), merged.run()) == (batches, batches)
        lookups = job.inputs.item_mapping, job.inputs.categories, job.inputs.item_corrections
        assert rows(job.curated()) == rows(cur.curate(kept, *lookups)) and rows(job.quarantine()) == rows(cur.quarantine(kept, *lookups))
        assert rows(merged.curated()) == rows(cur.curate(cur.latest_versions(kept), *lookups))
        assert job.late_lines(None).count() == missed and merged.late_lines(None).count() == missed
