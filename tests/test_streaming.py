from collections import Counter

from pyspark.sql import functions as F

from spendcast.operators import curate as cur
from spendcast.plans.stages import SpendStages
from spendcast.sources.tables import Inputs, read_table
from spendcast.streaming import jobs


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land(spark, data_dir, landing, years):
    bookings = read_table(spark, data_dir, "bookings")
    for y in years:
        bookings.where(F.year("loaded_at") == y).coalesce(1).write.parquet(
            f"{landing}/load_year={y}")


def test_streams_resume_and_match_batch_results(spark, sf001, scratch):
    years = sorted(r[0] for r in read_table(spark, sf001, "bookings")
                   .select(F.year("loaded_at")).distinct().collect())
    landing = scratch + "/landing"
    inputs = Inputs(spark, sf001)
    outs = {k: f"{scratch}/{k}" for k in ("curate", "daily", "latest", "monthly")}

    def run_all():
        queries = [
            jobs.curate_stream(jobs.booking_stream(spark, landing), inputs, outs["curate"],
                               outs["curate"] + "/_ck"),
            jobs.daily_totals_stream(jobs.booking_stream(spark, landing), inputs, outs["daily"],
                                     outs["daily"] + "/_ck"),
            jobs.latest_versions_stream(jobs.booking_stream(spark, landing), outs["latest"],
                                        outs["latest"] + "/_ck"),
            jobs.watermarked_monthly_stream(jobs.booking_stream(spark, landing), inputs,
                                            outs["monthly"], outs["monthly"] + "/_ck"),
        ]
        for q in queries:
            q.awaitTermination()

    half = len(years) // 2
    land(spark, sf001, landing, years[:half])
    run_all()
    assert jobs.compact_latest_versions(spark, outs["latest"]) == 1
    land(spark, sf001, landing, years[half:])
    run_all()   # restarted from the checkpoints

    st = SpendStages(spark, sf001)
    assert rows(jobs.streamed_curated(spark, outs["curate"])) == rows(st.curated)
    assert rows(jobs.streamed_quarantine(spark, outs["curate"])) == rows(st.quarantine)
    assert rows(jobs.streamed_daily_totals(spark, outs["daily"])) == rows(st.daily)
    assert rows(jobs.streamed_latest_versions(spark, outs["latest"])) == \
        rows(cur.latest_versions(inputs.bookings))
    monthly = spark.read.parquet(outs["monthly"] + "/monthly")
    assert monthly.count() > 0
    batch = (st.curated.groupBy("property_name", "category_standard",
                                F.last_day("booking_date").alias("booking_month"))
             .agg(F.count(F.lit(1)).alias("rows")))
    closed = monthly.join(batch, ["property_name", "category_standard", "booking_month"],
                          "left").where(monthly["rows"] > batch["rows"])
    assert closed.count() == 0
