"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the
tables a job needs, run the operators and, where a job stores results, write
them below the cluster's shared folder and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions.calendar import epoch_seconds, from_epoch_seconds
from roadflow.operators import analytics as A
from roadflow.operators import approx as AP
from roadflow.operators import faults as FL
from roadflow.operators import gazetteer as G
from roadflow.operators import models as M
from roadflow.operators import quality as Q
from roadflow.operators import reissues as RI
from roadflow.operators import reports as R
from roadflow.operators import sites as S
from roadflow.operators import spatial as SP
from roadflow.operators import timeseries as TS
from roadflow.operators import traffic as TR
from roadflow.operators.staging import stage_readings
from roadflow.plans import ingest as IN
from roadflow.plans import quality as QP
from roadflow.plans.enrichment import build_enrichment, enrichment_of, enriched_of
from roadflow.plans.named_tables import publish_named_tables as publish_in_catalog
from roadflow.plans.reporting import REPORT_TABLES, counts_frame, publish
from roadflow.plans.staging import (
    append_staged, month_manifest, monthly_file_manifest as manifest_counts, read_staged, source_file_uris as file_uris,
    store_staged,
)
from roadflow.sinks.store import materialize, new_run_dir, table_dir, write_counted, write_parquet
from roadflow.sources import feed as FD
from roadflow.sources import tables as T
from roadflow.streaming import completion as CL
from roadflow.streaming import live as LV


# --- sites ---

def site_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.site_centroids(stage_readings(T.readings(spark, data_dir)))


def site_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.site_addresses(T.geocodes(spark, data_dir))


def tag_site_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment_of(spark, data_dir, "tag_site_districts").tagged


def tag_districts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = S.site_centroids(stage_readings(T.readings(spark, data_dir)))
    return S.tag_districts_normalized(centroids, S.site_addresses(T.geocodes(spark, data_dir)),
                                      T.districts(spark, data_dir))


def unmatched_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    e = enrichment_of(spark, data_dir, "unmatched_sites")
    return S.unmatched_sites(T.readings(spark, data_dir), e.centroids, e.addresses, e.tagged)


def site_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.site_registry(T.readings(spark, data_dir))


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address dimension, stored from earlier answers and then merged with later ones.

    Requests before the median request time build the stored dimension; the
    later requests are merged into it, closing the versions they supersede.
    """
    geocodes = T.geocodes(spark, data_dir)
    cut = geocodes.agg(from_epoch_seconds(
        F.percentile_approx(epoch_seconds("requested_at"), 0.5, 10_000)).alias("cut"))
    cut_at = cut.scalar()
    root = new_run_dir(spark, "address_history")
    stored = materialize(S.address_history(geocodes.where(F.col("requested_at") < cut_at)),
                         f"{root}/stored")
    merged = S.merge_address_history(stored, geocodes.where(F.col("requested_at") >= cut_at))
    return materialize(merged, table_dir(spark, "address_history"))


def locate_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """An address for every site cell, stored for enrichments that shall lose no located site."""
    found = G.locate_all_sites(T.readings(spark, data_dir), S.site_addresses(T.geocodes(spark, data_dir)),
                               new_run_dir(spark, "locate_all_sites"))
    return materialize(found, table_dir(spark, "located_sites"))


# --- enrichment and reports ---

def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings, written (replacing earlier output) and read back.

    Row counts of the readings, sites, tagged sites and enriched rows are
    stored beside them, showing what the two joins lose or duplicate.  They
    are taken from the site table and while writing, so nothing is read again.
    """
    e = enrichment_of(spark, data_dir, "enrich_readings")
    path = table_dir(spark, "enriched")
    written = write_counted(e.enriched, lambda df: write_parquet(df, path))
    sites, readings = e.centroids.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_readings"), F.lit(0))).first()
    counts = {"readings": readings, "sites": sites, "tagged_sites": e.tagged_rows, "enriched": written}
    counts_frame(spark, counts, "stage", "n_rows", list(counts)).write.mode("overwrite").parquet(
        f"{e.store_dir}/stage_counts")
    return spark.read.parquet(path).select(*e.enriched.columns)


def report_site_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published as ``reports_avg``, replacing what was there."""
    report = R.report_site_hourly(enriched_of(spark, data_dir, "report_site_hourly"))
    return materialize(report, table_dir(spark, "reports_avg"))


def report_district_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published as ``reports_district``, replacing what was there."""
    report = R.report_district_monthly(enriched_of(spark, data_dir, "report_district_monthly"))
    return materialize(report, table_dir(spark, "reports_district"))


def report_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published as ``reports_location``, replacing what was there."""
    report = R.report_location_counts(enriched_of(spark, data_dir, "report_location_counts"))
    return materialize(report, table_dir(spark, "reports_location"))


def report_overall_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published as ``reports_overall``, replacing what was there."""
    report = R.report_overall_monthly(enriched_of(spark, data_dir, "report_overall_monthly"))
    return materialize(report, table_dir(spark, "reports_overall"))


def district_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend of each district's monthly mean speed, to flag those that slow down."""
    return R.district_speed_trend(R.report_district_monthly(
        enriched_of(spark, data_dir, "district_speed_trend")))


def report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_rollup(enriched_of(spark, data_dir, "report_rollup"))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hour_of_day_profile(enriched_of(spark, data_dir, "hour_of_day_profile"))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.map_points(enriched_of(spark, data_dir, "map_points"))


def month_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    overall = R.report_overall_monthly(enriched_of(spark, data_dir, "month_year_comparison"))
    return R.month_year_comparison(overall)


def site_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.site_time_series(R.report_site_hourly(enriched_of(spark, data_dir, "site_time_series")))


def district_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = R.report_district_monthly(enriched_of(spark, data_dir, "district_time_series"))
    return R.district_time_series(monthly)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables, replacing their content, and return each one's row count."""
    e = enrichment_of(spark, data_dir, "publish_reports")
    counts = publish(e, table_dir(spark, "published"))
    return counts_frame(spark, counts, "table_name", "row_count", REPORT_TABLES)


def publish_named_tables(spark: SparkSession, data_dir: str, dataset: str = "dataset",
                         names: dict[str, str] | None = None, file_format: str = "parquet") -> DataFrame:
    """Publish the same five tables in the catalog, under chosen names and in a chosen format."""
    e = enrichment_of(spark, data_dir, "publish_named_tables")
    return publish_in_catalog(e, table_dir(spark, f"catalog/{dataset}"), dataset, names, file_format)


def travel_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer trips take than in free flow, per district and month."""
    e = enrichment_of(spark, data_dir, "travel_time_index")
    free_flow = materialize(TR.free_flow_speeds(T.readings(spark, data_dir)), f"{e.store_dir}/free_flow")
    return TR.travel_time_index(e.enriched, free_flow)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at every stage, showing what the two joins lose or duplicate."""
    e = enrichment_of(spark, data_dir, "stage_row_counts")
    published = publish(e, f"{e.store_dir}/published")
    counts = {
        "readings": e.centroids.agg(F.coalesce(F.sum("n_readings"), F.lit(0))).first()[0],
        "sites": e.centroids.count(),
        "tagged_sites": e.tagged_rows,
        "enriched": published["reports_full"],
        "reports_avg": published["reports_avg"],
        "reports_district": published["reports_district"],
        "reports_location": published["reports_location"],
        "reports_overall": published["reports_overall"],
    }
    return counts_frame(spark, counts, "stage", "n_rows", list(counts))


# --- staging ---

def stage_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings stored by batch, read back from the store."""
    path = f"{new_run_dir(spark, 'stage_landed_readings')}/staged"
    store_staged(stage_readings(T.readings(spark, data_dir)), path)
    return read_staged(spark, path)


def source_file_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each expected monthly file comes from, and whether it still has to be fetched."""
    return file_uris(T.readings(spark, data_dir))


def monthly_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_counts(T.readings(spark, data_dir), month_manifest(spark))


# --- quality ---

def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings failing a check, stored apart from clean rows and read back.

    Rows per failed check are stored beside the split.
    """
    root = new_run_dir(spark, "quarantine_bad_readings")
    classified = QP.store_classified(T.readings(spark, data_dir), f"{root}/classified")
    QP.counts_per_reason(classified).write.mode("overwrite").parquet(f"{root}/reason_counts")
    return QP.quarantine(classified)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings once each, stored by source month and read back."""
    root = new_run_dir(spark, "clean_readings")
    classified = QP.store_classified(T.readings(spark, data_dir), f"{root}/classified")
    return QP.store_clean(classified, f"{root}/clean")


def stray_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stray_month_rows(T.readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedupe_readings(T.readings(spark, data_dir))


def duplicate_readings_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_readings_by_file(T.readings(spark, data_dir))


def speed_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.speed_order_check(T.readings(spark, data_dir))


def profile_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.profile_source_files(T.readings(spark, data_dir))


def geohash_key_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.geohash_key_issues(T.readings(spark, data_dir))


def position_cell_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.position_cell_check(T.readings(spark, data_dir))


# --- re-issued files ---

def ingest_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed re-issue rows, stored by batch with the quarantine beside them."""
    return IN.ingest_feed(T.feed_lines(spark, data_dir), new_run_dir(spark, "ingest_reissued_files"))


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unloadable data lines, written beside the staged data and read back."""
    root = new_run_dir(spark, "quarantine_feed_lines")
    IN.ingest_feed(T.feed_lines(spark, data_dir), root)
    return spark.read.parquet(f"{root}/quarantine")


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.check_file_headers(T.feed_lines(spark, data_dir))


def reload_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged months with every re-issued month replaced whole by its re-issue."""
    path = f"{new_run_dir(spark, 'reload_reissued_months')}/staged"
    store_staged(stage_readings(T.readings(spark, data_dir)), path)
    return IN.reload_reissued(spark, path, T.feed_lines(spark, data_dir))


def append_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged months with the re-issued rows added beside the rows they re-issue."""
    root = new_run_dir(spark, "append_reissued_months")
    store_staged(stage_readings(T.readings(spark, data_dir)), f"{root}/staged")
    parsed, _ = IN.parse_feed(T.feed_lines(spark, data_dir), root)
    append_staged(parsed, f"{root}/staged")
    return read_staged(spark, f"{root}/staged")


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each re-issued month adds, removes and changes, before it replaces the loaded one."""
    root = new_run_dir(spark, "reissue_diff")
    feed = T.feed_lines(spark, data_dir)
    parsed, _ = IN.parse_feed(feed, root)
    batches = materialize(IN.reissued_batches(feed), f"{root}/batches")
    return RI.reissue_diff(stage_readings(T.readings(spark, data_dir)), parsed, batches)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """District-month figures that change once re-issued months replace the loaded ones."""
    old = enrichment_of(spark, data_dir, "report_revisions")
    root = new_run_dir(spark, "report_revisions")
    merged = materialize(IN.merge_reissued(stage_readings(T.readings(spark, data_dir)), T.feed_lines(spark, data_dir)),
                         f"{root}/merged")
    new = build_enrichment(merged, T.geocodes(spark, data_dir), T.districts(spark, data_dir), root)
    return RI.report_revisions(old.enriched, new.enriched)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, merge re-issued months, enrich and publish; return published row counts."""
    root = new_run_dir(spark, "refresh_all")
    store_staged(stage_readings(T.readings(spark, data_dir)), f"{root}/staged")
    merged = IN.reload_reissued(spark, f"{root}/staged", T.feed_lines(spark, data_dir))
    e = build_enrichment(merged, T.geocodes(spark, data_dir), T.districts(spark, data_dir), root, stored_by_batch=True)
    counts = publish(e, f"{root}/published")
    return counts_frame(spark, counts, "table_name", "row_count", REPORT_TABLES)


# --- district analytics over enriched readings ---

def busiest_sites_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.busiest_sites_top_k(enriched_of(spark, data_dir, "busiest_sites_top_k"))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekday_weekend_profile(enriched_of(spark, data_dir, "weekday_weekend_profile"))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = R.report_district_monthly(enriched_of(spark, data_dir, "year_over_year_change"))
    return A.year_over_year_change(monthly)


def district_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = R.report_district_monthly(enriched_of(spark, data_dir, "district_rank_by_month"))
    return A.district_rank_by_month(monthly)


def speed_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.speed_volume_correlation(enriched_of(spark, data_dir, "speed_volume_correlation"))


def district_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.district_traffic_share(enriched_of(spark, data_dir, "district_traffic_share"))


def speed_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.speed_band_histogram(enriched_of(spark, data_dir, "speed_band_histogram"))


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_sites(enriched_of(spark, data_dir, "approx_distinct_sites"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_speed_quantiles(enriched_of(spark, data_dir, "approx_speed_quantiles"))


# --- per-site time series ---

def rush_hour_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.rush_hour_peaks(T.readings(spark, data_dir))


def hour_matrix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.hour_matrix_pivot(T.readings(spark, data_dir))


def site_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.site_speed_percentiles(T.readings(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.anomaly_scores(T.readings(spark, data_dir))


def rolling_24h_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.rolling_24h_volume(T.readings(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.congestion_episodes(T.readings(spark, data_dir))


def site_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.site_coverage_gaps(T.readings(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.hourly_gap_fill(T.readings(spark, data_dir))


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.monthly_completeness(T.readings(spark, data_dir))


# --- faults ---

def merged_fault_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.merged_fault_intervals(T.fault_reports(spark, data_dir))


def fault_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.fault_impact(T.fault_reports(spark, data_dir), T.readings(spark, data_dir))


def fault_free_district_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district-month report without readings taken during a site's fault."""
    root = new_run_dir(spark, "fault_free_district_monthly")
    intervals = materialize(FL.merged_fault_intervals(T.fault_reports(spark, data_dir)),
                            f"{root}/fault_intervals")
    enriched = enriched_of(spark, data_dir, "fault_free_district_monthly")
    kept = FL.drop_fault_rows(enriched, intervals)
    return kept.groupBy(*R.DISTRICT_MONTHLY_KEYS).agg(F.count(F.lit(1)).alias("n_readings"),
                                                       *R.averages())


def site_downtime_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours without readings per site and month, explained by fault reports or not."""
    return TR.site_downtime_by_month(T.readings(spark, data_dir), T.fault_reports(spark, data_dir),
                                     new_run_dir(spark, "site_downtime_by_month"))


def annual_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily traffic per site and year, corrected for missing hours."""
    return TR.annual_daily_traffic(T.readings(spark, data_dir))


# --- live feed ---

def _parsed_live(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    root = new_run_dir(spark, name)
    parsed, quarantine = LV.parse_live_feed(spark, data_dir, root)
    return root, parsed, quarantine


def live_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings parsed from the live feed by a streaming query, read back."""
    _, parsed, _ = _parsed_live(spark, data_dir, "live_parse_messages")
    return LV.read_parsed(spark, parsed)


def live_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of messages whose payload is not a JSON object."""
    _, _, quarantine = _parsed_live(spark, data_dir, "live_malformed_messages")
    return spark.read.parquet(quarantine).select(*LV.QUARANTINE_COLUMNS)


def live_hourly_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root, parsed, _ = _parsed_live(spark, data_dir, "live_hourly_site_counts")
    return LV.hourly_site_counts(spark, parsed, root)


def live_late_policy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root, parsed, _ = _parsed_live(spark, data_dir, "live_late_policy_counts")
    return LV.late_policy_counts(spark, parsed, root)


def live_latest_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    root, parsed, _ = _parsed_live(spark, data_dir, "live_latest_per_site")
    return LV.latest_per_site(spark, parsed, root)


def live_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root, parsed, _ = _parsed_live(spark, data_dir, "live_sensor_sessions")
    return LV.sensor_sessions(spark, parsed, root)


def live_sliding_district_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    root, parsed, _ = _parsed_live(spark, data_dir, "live_sliding_district_volume")
    tagged = enrichment_of(spark, data_dir, "live_sliding_district_volume").tagged
    return LV.sliding_district_volume(spark, parsed, tagged, root)


def live_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root, parsed, _ = _parsed_live(spark, data_dir, "live_fault_alerts")
    return LV.fault_alerts(spark, parsed, T.fault_reports(spark, data_dir), root)


def live_congestion_alerts(spark: SparkSession, data_dir: str,
                           before: dt.datetime = dt.datetime(2022, 12, 1)) -> DataFrame:
    """Live messages at less than half the speed that was usual before the live feed began."""
    root, parsed, _ = _parsed_live(spark, data_dir, "live_congestion_alerts")
    usual = materialize(LV.usual_speeds(T.readings(spark, data_dir), before), f"{root}/usual_speeds")
    return LV.congestion_alerts(spark, parsed, usual, root)


def complete_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings and, for site-hours that no file holds, the live messages."""
    root, parsed, _ = _parsed_live(spark, data_dir, "complete_with_live")
    store_staged(stage_readings(T.readings(spark, data_dir)), f"{root}/staged")
    CL.store_file_hours(read_staged(spark, f"{root}/staged"), f"{root}/file_hours")
    CL.add_missing_hours(spark, parsed, f"{root}/file_hours", root)
    return CL.read_completed(spark, f"{root}/staged", root)


def live_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    _, parsed, _ = _parsed_live(spark, data_dir, "live_arrival_delays")
    return LV.arrival_delays(LV.read_parsed(spark, parsed))


def live_vs_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    _, parsed, _ = _parsed_live(spark, data_dir, "live_vs_file_reconciliation")
    return LV.file_reconciliation(LV.read_parsed(spark, parsed), T.readings(spark, data_dir))


# --- sampling, sketches and neighbourhoods ---

def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.sample_readings(T.readings(spark, data_dir))


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_heavy_sites(T.readings(spark, data_dir))


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "nearest_sites")
    centroids = materialize(S.site_centroids(stage_readings(T.readings(spark, data_dir))),
                            f"{root}/sites")
    return SP.nearest_sites(centroids, store_dir=root)


def site_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "site_corridors")
    centroids = materialize(S.site_centroids(stage_readings(T.readings(spark, data_dir))),
                            f"{root}/sites")
    return SP.site_corridors(centroids, root)


# --- learned views ---

def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_run_dir(spark, "site_profile_clusters")
    pivot = materialize(TS.hour_matrix_pivot(T.readings(spark, data_dir)), f"{root}/pivot")
    return M.site_profile_clusters(pivot, store_dir=root)


def vehicle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.vehicle_forecast(T.readings(spark, data_dir))


def fault_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fault_detector(T.readings(spark, data_dir), T.fault_reports(spark, data_dir),
                    new_run_dir(spark, "fault_detector"))
