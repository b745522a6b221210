"""Shape of the physical plans: broadcast dimensions, pruned scans, Python only in models."""

from spendcast.functions import joins
from spendcast.operators import fanout, forecast, resample
from spendcast.plans.stages import SpendStages
from spendcast.schemas import SERIES_KEYS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_broadcasts_lookups_and_stays_in_the_jvm(spark, sf001):
    plan = plan_text(SpendStages(spark, sf001).curated)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_typed_scan_prunes_columns(spark, sf001):
    df = SpendStages(spark, sf001).typed.select("entry_id", "booking_date")
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "bookings" in line and "FileScan" in line]
    assert scan and "gross_amount" not in scan[0] and "stand_name" not in scan[0]


def test_weekly_panel_aggregates_without_python(spark, sf001):
    plan = plan_text(SpendStages(spark, sf001).selected_daily)
    assert "Python" not in plan and "Pandas" not in plan


def test_weeks_are_built_with_one_shuffle_of_the_days(spark, scratch):
    keys = ", ".join(f"{k} string" for k in SERIES_KEYS)
    spark.createDataFrame([], f"{keys}, booking_date date, gross_amount decimal(18,2)").write.parquet(f"{scratch}/daily")
    spark.createDataFrame([], "cutoff date").write.parquet(f"{scratch}/cutoff")
    plan = plan_text(resample.month_aligned_weekly(spark.read.parquet(f"{scratch}/daily"), spark.read.parquet(f"{scratch}/cutoff")))
    assert plan.count("hashpartitioning") == 1


def test_stored_predictions_are_repaired_without_a_shuffle(spark, scratch):
    spark.createDataFrame([], fanout.predictions_schema(SERIES_KEYS)).write.parquet(f"{scratch}/raw")
    plan = plan_text(forecast.repaired_predictions(fanout.successes(spark.read.parquet(f"{scratch}/raw"))))
    assert "Exchange" not in plan and "Window" not in plan


def test_tasks_of_the_weekly_alignment_grow_with_the_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 10)
    days = spark.range(200).selectExpr("cast(null as string) p", "date_from_unix_date(cast(id as int)) booking_date",
                                       "cast(id as double) gross_amount")
    predicted = days.withColumnRenamed("gross_amount", "predicted")
    aligned = forecast.align_weekly(days.where("gross_amount < 100"), predicted, ["p"])
    assert ", 31)" in plan_text(aligned)
    rows = aligned.collect()
    assert len(rows) == 200 and sum(r.gross_amount == r.predicted for r in rows) == 100
