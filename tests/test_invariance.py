"""Results do not depend on input row order or on the number of partitions."""

from collections import Counter

from pyspark.sql import functions as F

from spendcast.operators import curate as cur
from spendcast.operators import resample, series
from spendcast.sources.tables import Inputs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_order_and_partitioning_do_not_change_results(spark, sf001):
    i = Inputs(spark, sf001)
    base = i.bookings

    def chain(bookings):
        curated = cur.curate(bookings, i.item_mapping, i.categories, i.item_corrections)
        daily = series.daily_totals(curated)
        flags = series.eligibility(series.activity_profile(daily))
        weekly = resample.month_aligned_weekly(
            series.restrict_to(daily, series.selected_series(flags)), series.spend_cutoff(daily))
        return daily, flags, weekly

    expected = [rows(df) for df in chain(base)]
    shuffled = base.orderBy(F.rand(seed=3)).repartition(7)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = [rows(df) for df in chain(shuffled)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == expected
