import datetime as dt

from spendcast.sources.tables import Inputs
from spendcast.streaming import jobs
from tests import tables


def test_rows_for_closed_months_are_dropped(spark, scratch):
    # Made-up bookings: spend in January and June, then a late January line.
    m = tables.mapping(spark, [("milk", "milk", "Dairy", "11111", "0")])
    inputs = Inputs(spark, scratch)
    for name, frame in (("item_mapping", m), ("categories", tables.categories(spark, ["11111"])),
                        ("item_corrections", tables.corrections(spark))):
        frame.write.parquet(f"{scratch}/{name}.parquet")
    landing = scratch + "/landing"
    first = tables.bookings(spark, [(1, "2024-01-10", 5, "H", "milk", "K"),
                                    (2, "2024-06-10", 7, "H", "milk", "K")])
    first.coalesce(1).write.parquet(landing + "/part=1")
    out, ck = scratch + "/out", scratch + "/ck"
    jobs.watermarked_monthly_stream(jobs.booking_stream(spark, landing), inputs, out, ck,
                                    lateness="45 days").awaitTermination()
    late = tables.bookings(spark, [(3, "2024-01-20", 11, "H", "milk", "K"),
                                   (4, "2024-06-12", 1, "H", "milk", "K"),
                                   (5, "2024-09-01", 2, "H", "milk", "K")])
    late.coalesce(1).write.parquet(landing + "/part=2")
    jobs.watermarked_monthly_stream(jobs.booking_stream(spark, landing), inputs, out, ck,
                                    lateness="45 days").awaitTermination()
    got = {r.booking_month: (int(r.gross_amount), r.rows)
           for r in spark.read.parquet(out + "/monthly").collect()}
    # January closed after the first file (June minus 45 days is past January), so the late
    # January line is dropped; June stays open until September arrives and keeps both lines.
    assert got[dt.date(2024, 1, 31)] == (5, 1)
    assert got[dt.date(2024, 6, 30)] == (8, 2)
    assert dt.date(2024, 9, 30) not in got


def test_a_line_within_the_allowance_is_kept_whatever_the_mapping_size(spark, scratch):
    # Made-up bookings: an August line arrives when the newest booking is of 1 October.
    m = tables.mapping(spark, [("milk", "milk", "Dairy", "11111", "0")])
    inputs = Inputs(spark, scratch)
    for name, frame in (("item_mapping", m), ("categories", tables.categories(spark, ["11111"])),
                        ("item_corrections", tables.corrections(spark))):
        frame.write.parquet(f"{scratch}/{name}.parquet")
    landing, out, ck = scratch + "/landing", scratch + "/out", scratch + "/ck"
    parts = [[(1, "2024-08-10", 5, "H", "milk", "K"), (2, "2024-10-01", 7, "H", "milk", "K")],
             [(3, "2024-08-20", 11, "H", "milk", "K")], [(4, "2025-03-01", 1, "H", "milk", "K")]]
    spark.conf.set("spendcast.broadcast.maxRows", "0")
    try:
        for i, part in enumerate(parts):
            tables.bookings(spark, part).coalesce(1).write.parquet(f"{landing}/part={i}")
            jobs.watermarked_monthly_stream(jobs.booking_stream(spark, landing), inputs, out, ck,
                                            lateness="45 days").awaitTermination()
    finally:
        spark.conf.unset("spendcast.broadcast.maxRows")
    got = {r.booking_month: int(r.gross_amount) for r in spark.read.parquet(out + "/monthly").collect()}
    assert got[dt.date(2024, 8, 31)] == 16
