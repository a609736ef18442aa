"""Check that each named query with a SQL equivalent returns the same rows as its reference SQL."""

import pytest

from tests.compare import assert_same_rows, run_sql
from wakeline.plans import queries as plans
from wakeline.reports import queries as reports
from wakeline.statements import render_statement
from wakeline.streaming import queries as streaming
from wakeline.tracks import queries as tracks
from wakeline.traffic import queries as traffic
from wakeline.vessels import queries as vessels
from wakeline.zones import queries as zones

SQL_NAME_OVERRIDES = {
    plans.archive_manifest: "wanted_archives",
    plans.list_archives: "archive_listing",
    plans.pending_archives: "archives_to_fetch",
    plans.stale_downloads: "download_states",
    plans.fetch_range: "fetch_outcomes",
    plans.overwrite_days: "merged_index",
    plans.index_lookup: "moving_tankers",
    reports.build_broadcasts: "broadcasts",
    reports.track_segments: "segments",
    reports.preview_day: "day_preview",
    reports.ingest_counts: "file_counts",
    reports.rejected_ids: "rejection_counts",
    reports.column_profile: "column_faults",
    reports.late_reports: "filing_lags",
    reports.reissue_changes: "delivery_changes",
    vessels.vessel_registry: "registry",
    vessels.identity_history: "identity_periods",
    vessels.identifier_checks: "checked_identifiers",
    vessels.identity_clusters: "linked_identities",
    vessels.vessel_search: "lookup_matches",
    vessels.watchlist_extract: "watched_broadcasts",
    vessels.vessel_month_summary: "vessel_months",
    vessels.fleet_activity: "activity_by_group",
    vessels.top_distance_vessels: "furthest_travelled",
    vessels.fleet_turnover: "turnover",
    tracks.clean_fixes: "linked_fixes",
    tracks.position_spikes: "spikes",
    tracks.shared_id_suspects: "jumpy_days",
    tracks.reception_quality: "reporting_intervals",
    tracks.stop_episodes: "stops",
    tracks.status_durations: "time_by_status",
    tracks.wrap_safe_extent: "daily_extents",
    tracks.resample_tracks: "resampled",
    tracks.fleet_snapshots: "hourly_snapshots",
    traffic.transit_count_grid: "transit_counts",
    traffic.vessel_encounters: "encounters",
    traffic.close_passes: "near_misses",
    traffic.contact_chains: "contacts",
    traffic.similar_routes: "similar_footprints",
    zones.area_search: "area_matches",
    zones.zone_traffic: "daily_zone_traffic",
    zones.speed_zone_breaches: "speeding",
    zones.signal_gaps: "silences",
    zones.port_calls: "calls",
    zones.port_flows: "route_matrix",
    zones.voyage_log: "voyage_times",
    zones.emission_activity: "engine_loads",
    zones.port_occupancy: "occupancy",
    zones.nearest_port: "stops_by_port",
    zones.anchorage_discovery: "stop_clusters",
    streaming.stream_daily_index: "live_index",
    streaming.stream_latest_position: "latest_positions",
    streaming.stream_hourly_traffic: "hourly_traffic",
    streaming.stream_distinct_reports: "distinct_reports",
    streaming.stream_zone_alerts: "zone_events",
    streaming.stream_silence_alerts: "silence_alerts",
}


@pytest.mark.parametrize("query", SQL_NAME_OVERRIDES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables_dir, query):
    expected = run_sql(tables_dir, render_statement(SQL_NAME_OVERRIDES[query]))
    assert_same_rows(query(spark, tables_dir), expected)
