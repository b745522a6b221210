"""Changes of a series' selection, followed batch by batch."""

import datetime as dt
import random

from pyspark.sql import functions as F

from spendcast.operators import curate as cur
from spendcast.operators.status import first_arrivals, status_changes
from spendcast.plans.stages import SpendStages
from spendcast.schemas import SERIES_KEYS
from spendcast.sources.tables import Inputs, read_table
from spendcast.streaming.jobs import booking_stream
from spendcast.streaming.status import series_status_stream, streamed_series_status


def replayed(rows):
    """Every series judged at the end of every load day, from all rows loaded until then."""
    changes, state = set(), {}
    for today in sorted({load for _, _, load in rows}):
        days = {}
        for name, day, load in rows:
            if load <= today:
                days.setdefault(name, set()).add(day)
        latest = max(max(d) for d in days.values())
        for name, own in days.items():
            last = max(own)
            months = (latest.year - last.year) * 12 + latest.month - last.month
            selected = len(own) >= 11 and months < 4
            if selected != state.get(name, False):
                changes.add((name, today, selected, last))
            state[name] = selected
    return changes


def made_up_rows(seed):
    """Series with pauses of some months, late lines, repeated lines and one without a name."""
    rng = random.Random(seed)
    rows = []
    for name in ["steady", "pausing", "brief", None]:
        day = dt.date(2023, 1, 1) + dt.timedelta(days=rng.randrange(60))
        while day < dt.date(2024, 12, 31):
            late = rng.choice([0, 0, 1, 1, 2, 150])
            rows += [(name, day, day + dt.timedelta(days=late))] * rng.choice([1, 1, 2])
            pause = 0 if name == "steady" else rng.choice([0] * 12 + [100, 130, 200])
            day += dt.timedelta(days=rng.randrange(1, 12) + pause)
            if name == "brief" and len(rows) % 17 == 0:
                break
    return rows


def test_changes_equal_a_replay_of_every_day(spark):
    for seed in range(4):
        rows = made_up_rows(seed)
        frame = spark.createDataFrame([(n, "c", "k", "i", d, load) for n, d, load in rows],
                                      ", ".join(f"{k} string" for k in SERIES_KEYS)
                                      + ", booking_date date, load_day date")
        found = status_changes(first_arrivals(frame)).collect()
        got = [(r["property_name"], r["changed_on"], r["selected"], r["last_date"]) for r in found]
        assert len(got) == len(set(got))
        assert set(got) == replayed(rows)


def test_no_rows_no_changes(spark, sf001):
    empty = SpendStages(spark, sf001).curated.limit(0).select(
        *SERIES_KEYS, "booking_date", F.to_date("loaded_at").alias("load_day"))
    assert status_changes(first_arrivals(empty)).count() == 0


def test_stream_gives_the_same_changes_however_it_is_cut(spark, sf001, scratch):
    inputs = Inputs(spark, sf001)
    bookings = read_table(spark, sf001, "bookings")
    curated = cur.curate(bookings, inputs.item_mapping, inputs.categories, inputs.item_corrections)
    expected = status_changes(first_arrivals(curated.select(
        *SERIES_KEYS, "booking_date", F.to_date("loaded_at").alias("load_day"))))
    # the second cut lies within a load day that has bookings before and after it
    cuts = [dt.datetime(2023, 3, 1), bookings.where("loaded_at > '2024-06-01'").agg(
        F.percentile_approx("loaded_at", 0.4)).first()[0], dt.datetime(2100, 1, 1)]
    start = dt.datetime(1900, 1, 1)
    for n, end in enumerate(cuts):
        bookings.where((F.col("loaded_at") > F.lit(start)) & (F.col("loaded_at") <= F.lit(end))) \
            .coalesce(1).write.parquet(f"{scratch}/landing/part={n}")
        start = end
        series_status_stream(booking_stream(spark, scratch + "/landing"), inputs, scratch + "/out",
                             scratch + "/checkpoint").awaitTermination()
    found = streamed_series_status(spark, scratch + "/out")
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))

    last = found.groupBy(*SERIES_KEYS).agg(F.max_by("selected", "changed_on").alias("selected"))
    selected = SpendStages(spark, sf001).selected
    assert sorted(map(str, last.where("selected").select(*SERIES_KEYS).collect())) == \
        sorted(map(str, selected.collect()))
