"""Jobs compared with their DuckDB restatements on the same tables."""

import pytest

from spendcast.plans import (curation_jobs, feature_jobs, forecast_jobs, incremental_jobs,
                             month_completion, series_jobs)
from spendcast.plans.oracles import oracle_statements
from tests.oracle import compare

JOBS = {
    "typed_bookings": curation_jobs.typed_bookings,
    "active_item_mapping": curation_jobs.active_item_mapping,
    "curate_bookings": curation_jobs.curate_bookings,
    "quarantine_rejected_bookings": curation_jobs.quarantine_rejected_bookings,
    "daily_series_totals": series_jobs.daily_series_totals,
    "spend_cutoff": series_jobs.spend_cutoff,
    "series_activity_profile": series_jobs.series_activity_profile,
    "series_eligibility": series_jobs.series_eligibility,
    "approx_series_profile": series_jobs.approx_series_profile,
    "item_transactions_lookup": curation_jobs.item_transactions_lookup,
    "series_daily_lookup": series_jobs.series_daily_lookup,
    "gap_filled_daily": series_jobs.gap_filled_daily,
    "month_aligned_weekly": series_jobs.month_aligned_weekly,
    "monthly_active_spend": series_jobs.monthly_active_spend,
    "monthly_spend_by_category": series_jobs.monthly_spend_by_category,
    "series_label": series_jobs.series_label_table,
    "linear_trend_forecast": forecast_jobs.linear_trend_forecast,
    "ambiguous_item_mappings": curation_jobs.ambiguous_item_mappings,
    "unmapped_item_spend": curation_jobs.unmapped_item_spend,
    "bad_booking_dates": curation_jobs.bad_booking_dates,
    "item_name_variants": curation_jobs.item_name_variants,
    "latest_booking_versions": curation_jobs.latest_booking_versions,
    "duplicate_booking_report": curation_jobs.duplicate_booking_report,
    "strict_curate_bookings": curation_jobs.strict_curate_bookings,
    "mapping_coverage_by_property": curation_jobs.mapping_coverage_by_property,
    "curated_csv_round_trip": curation_jobs.curated_csv_round_trip,
    "monthly_series_totals": series_jobs.monthly_series_totals,
    "unselected_series_daily": series_jobs.unselected_series_daily,
    "own_month_weekly": series_jobs.own_month_weekly,
    "week_of_month_calendar": series_jobs.week_of_month_calendar,
    "split_series_label": series_jobs.split_series_label,
    "as_of_monthly_spend": series_jobs.as_of_monthly_spend,
    "complete_recent_months": month_completion.complete_recent_months,
    "forecast_calendar": forecast_jobs.forecast_calendar,
    "forecast_failures": forecast_jobs.forecast_failures,
    "forecast_monthly_actuals": forecast_jobs.forecast_monthly_actuals,
    "run_summary": forecast_jobs.run_summary,
    "restart_curation_after_stop": incremental_jobs.restart_curation_after_stop,
    "upsert_curated_bookings": incremental_jobs.upsert_curated_bookings,
    "fit_exam_preprocessor": feature_jobs.fit_exam_preprocessor,
    "exam_feature_layout": feature_jobs.exam_feature_layout,
    "prepare_exam_features": feature_jobs.prepare_exam_features,
    "apply_saved_preprocessor": feature_jobs.apply_saved_preprocessor,
    "unseen_level_check": feature_jobs.unseen_level_check,
    "property_forecast_rollup": forecast_jobs.property_forecast_rollup,
    "category_forecast_rollup": forecast_jobs.category_forecast_rollup,
    "multi_model_forecast_union": forecast_jobs.multi_model_forecast_union,
}

# Statements restating queries whose runs stop and restart or stream; those runs are
# checked in test_incremental and test_streaming.
DRIVEN_ELSEWHERE = {"stream_curate_bookings", "stream_daily_series_totals",
                    "stream_latest_versions", "resume_forecast_after_stop"}


def test_every_statement_has_a_job():
    assert set(oracle_statements()) == set(JOBS) | DRIVEN_ELSEWHERE


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, sf001, name):
    compare(JOBS[name](spark, sf001), oracle_statements()[name], sf001, digits=4)
