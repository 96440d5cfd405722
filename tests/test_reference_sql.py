"""Each job against the DuckDB statement that states its result."""

from __future__ import annotations

import pytest

from roadflow.plans import jobs
from roadflow.plans.reference_sql import reference_sql
from tests.support import assert_same_rows, duck, duck_rows, spark_rows

CHECKED = [
    "site_centroids", "site_addresses", "tag_site_districts", "tag_districts_normalized",
    "enrich_readings", "report_site_hourly", "report_district_monthly",
    "report_location_counts", "report_overall_monthly", "report_rollup",
    "hour_of_day_profile", "map_points", "month_year_comparison", "district_time_series",
    "publish_reports", "stage_row_counts", "stage_landed_readings", "monthly_file_manifest",
    "site_registry", "unmatched_sites", "address_history",
    "quarantine_bad_readings", "clean_readings", "stray_month_rows", "dedupe_readings",
    "duplicate_readings_by_file", "speed_order_check", "profile_source_files",
    "geohash_key_issues", "position_cell_check",
    "ingest_reissued_files", "quarantine_feed_lines", "check_file_headers",
    "reload_reissued_months", "refresh_all",
    "busiest_sites_top_k", "weekday_weekend_profile", "year_over_year_change",
    "district_rank_by_month", "speed_volume_correlation", "district_traffic_share",
    "speed_band_histogram", "rush_hour_peaks", "hour_matrix_pivot", "site_speed_percentiles",
    "anomaly_scores", "rolling_24h_volume", "congestion_episodes", "site_coverage_gaps",
    "hourly_gap_fill", "monthly_completeness", "merged_fault_intervals", "fault_impact",
    "fault_free_district_monthly",
    "live_parse_messages", "live_malformed_messages", "live_hourly_site_counts",
    "live_late_policy_counts", "live_latest_per_site", "live_sensor_sessions",
    "live_sliding_district_volume", "live_fault_alerts", "live_arrival_delays",
    "live_vs_file_reconciliation", "nearest_sites",
    "publish_named_tables", "append_reissued_months", "reissue_diff", "report_revisions", "travel_time_index",
    "annual_daily_traffic", "site_downtime_by_month", "locate_all_sites", "live_congestion_alerts",
    "complete_with_live",
]
ORDERED = {"district_time_series"}
# Jobs whose output has a row per site and hour of the whole period.
TINY_ONLY = {"hourly_gap_fill"}


ZONE_SENSITIVE = ["live_late_policy_counts", "live_arrival_delays", "monthly_completeness",
                  "fault_impact", "merged_fault_intervals", "report_district_monthly"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_results_do_not_depend_on_the_session_zone(spark, tiny_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark_rows(getattr(jobs, name)(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = duck_rows(duck(tiny_dir), reference_sql(name))
    assert_same_rows(got, want)
