from pyspark.sql import functions as F

from spendcast.plans import forecast_jobs


def test_manifests_and_summary_agree(spark, sf001):
    lines = forecast_jobs.series_manifests(spark, sf001)
    counts = {r["list"]: r["count"] for r in lines.groupBy("list").count().collect()}
    summary = {r.metric: r.value for r in forecast_jobs.run_summary(spark, sf001).collect()}
    assert counts.get("failed", 0) == summary["failed_series"]
    assert summary["failed_series"] == summary["selected_series"] - summary["forecast_series"]
    assert counts["selected"] <= summary["selected_series"]
    failed = lines.where(F.col("list") == "failed").collect()
    assert all(r.line.endswith(", linear_trend") for r in failed)
    assert lines.groupBy("list", "line").count().where("count > 1").count() == 0
