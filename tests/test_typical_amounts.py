"""Stored summaries of amounts; all bookings are made up for the tests."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from spendcast.operators.typical import RANGE
from spendcast.plans.incremental_jobs import IncrementalCuration
from spendcast.plans.typical_amounts import TypicalAmounts
from tests import tables


def test_ranges_hold_after_any_number_of_loads(spark, scratch):
    lookups = {"item_mapping": tables.mapping(spark, [("tea", "Tea", "Drinks", "11111", "0"), ("rice", "Rice", None, "22222", "0")]),
               "categories": tables.categories(spark), "item_corrections": tables.corrections(spark)}
    for name, table in lookups.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    rng = random.Random(1)
    lines = []
    for n in range(30_000):
        load = dt.datetime(2024, 1 + n // 10_000, 5)
        # amounts rise with each load, so no load looks like the whole
        amount = None if n % 50 == 0 else round(rng.lognormvariate(3 + n // 10_000, 1), 2)
        lines.append((n, f"{2023 + (n % 7 == 0)}-03-01", amount, "P", "rice" if n % 1000 == 1 else "tea", "C", load))
    for loads in (1, 2, 3):
        known = tables.bookings(spark, lines[:loads * 10_000])
        curation = IncrementalCuration(spark, scratch, f"{scratch}/curation", unit="month", bookings=known)
        assert curation.run() == 1
        job = TypicalAmounts(spark, curation, f"{scratch}/amounts")
        assert (job.refresh(), job.refresh()) == (1, 0)
    amounts = defaultdict(list)
    for r in curation.curated().where("gross_amount is not null").collect():
        amounts[r["category_standard"], r["booking_date"].year].append(r["gross_amount"])
    found = job.ranges().collect()
    assert {(r[0], r[1]) for r in found} == set(amounts) and len(found) == len(amounts) == 4
    for r in found:
        held = sorted(amounts[r[0], r[1]])
        assert r["amounts"] == len(held) and r["low"] <= r["middle"] <= r["high"]
        for name, share in RANGE.items():
            assert r[name] in held
            assert bisect_left(held, r[name]) / len(held) <= share + 0.01 and bisect_right(held, r[name]) / len(held) >= share - 0.01
