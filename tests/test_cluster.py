"""Tests that vessel jobs run on a cluster with a network-mounted checkpoint directory."""

from collections import Counter

import pytest

from tests.builders import (
    at,
    make_bbox_ring,
    csv_bytes,
    create_df,
    report,
    make_zone,
    zstd_bytes,
)
from wakeline.models import queries as models
from wakeline.plans import audit
from wakeline.plans import queries as plans
from wakeline.reports import queries as reports
from wakeline.sources.tables import SCHEMAS
from wakeline.streaming import queries as streaming
from wakeline.traffic import queries as traffic
from wakeline.vessels import queries as vessels
from wakeline.zones import queries as zones

NEW_YEAR_OFFSET_S = -86_400
DAY = at(NEW_YEAR_OFFSET_S).date()
NEXT_DAY = at(0).date()


def make_fleet_reports():
    """Yield reports where tanker 1 and vessel 2 pass while swapping ports, and 3 and 4 idle together at sea."""
    for step in range(27):
        offset_s = NEW_YEAR_OFFSET_S + 600 * step
        progress = min(max(step - 3, 0), 20) / 20
        sog = 18 if 0 < progress < 1 else 0
        yield report(1, offset_s, 10, 20 + progress, sog=sog, vessel_type=80)
        yield report(2, offset_s, 10.001, 21 - progress, sog=sog)
        yield report(3, offset_s, 12, 22, sog=0, call_sign="TWIN")
        yield report(4, offset_s, 12.001, 22, sog=0, call_sign="TWIN")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic tables with a local fleet archive for DAY and a remote archive for NEXT_DAY."""
    local_archive, remote_archive = (
        zstd_bytes(csv_bytes(rows)) for rows in (make_fleet_reports(), [report(5)])
    )
    base_url = "https://example.invalid"
    tables = {
        "raw_reports": make_fleet_reports(),
        "raw_archives": [(f"feed/raw/2025/ais-{DAY}.csv.zst", at(0), local_archive)],
        "remote_archives": [
            (f"{base_url}/2025/ais-{NEXT_DAY}.csv.zst", 200, remote_archive)
        ],
        "feed_runs": [("feed", base_url, DAY, NEXT_DAY, False)],
        "sea_zones": [
            make_zone(
                lon,
                "port",
                make_bbox_ring(lon - 0.01, 9.9, lon + 0.01, 10.1),
                ref_lat=10,
                ref_lon=lon,
            )
            for lon in (20, 21)
        ],
        "vessel_lookups": [(1, "mmsi", "3")],
        "area_lookups": [(1, 11, 13, 21, 23)],
        "type_codes": [(80, "tanker")],
    }
    data_dir = tmp_path_factory.mktemp("fleet")
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def audit_of_a_new_lake(spark, data_dir):
    lake = plans.build_lake(spark, data_dir)
    return audit.check_index(lake.broadcasts(), lake.index())


CASES = [
    (zones.anchorage_discovery, "mmsi", [3, 4]),
    (vessels.approx_speed_quantiles, "sog_p50", [18, 18]),
    (traffic.approx_vessels_per_cell, "vessels_estimate", {2: 20}),
    (models.arrival_time_model, "to_zone", {20: 19, 21: 19}),
    (traffic.close_passes, "mmsi_b", [2, 2]),
    (plans.backfill_gaps, "n_broadcasts", [1]),
    (zones.area_search, "mmsi", [3, 4]),
    (traffic.contact_chains, "hops", [0, 1]),
    (models.behaviour_clusters, "mmsi", [1, 2, 3, 4]),
    (plans.conversion_status, "n_clean", [108]),
    (plans.convert_day, "date", {DAY: 108}),
    (plans.convert_range, "n_broadcasts", [108, None]),
    (plans.convert_year, "message_count", {27: 4}),
    (reports.daily_index, "message_count", {27: 4}),
    (plans.coverage_gaps, "gap_start", [NEXT_DAY]),
    (zones.emission_activity, "mode", {"underway": 17, "berth": 4, "idle": 1}),
    (plans.fetch_range, "outcome", ["skipped", "downloaded"]),
    (vessels.fleet_turnover, "n_new", [4]),
    (plans.forced_refresh, "action", ["untouched", "written"]),
    (vessels.identity_clusters, "cluster_id", [1, 2, 3, 3]),
    (plans.index_lookup, "mmsi", {1: 27}),
    (streaming.incremental_ingest, "n_broadcasts", [108]),
    (audit_of_a_new_lake, "consistent", [True]),
    (zones.nearest_port, "zone_id", {20: 2, 21: 4}),
]


@pytest.mark.usefixtures("as_if_on_a_cluster")
@pytest.mark.parametrize(("job", "column", "expected"), CASES)
def test_job_requires_only_checkpoint_directory(spark, folder, job, column, expected):
    assert Counter(row[column] for row in job(spark, folder).collect()) == Counter(
        expected
    )
