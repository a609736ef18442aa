"""Tests for incremental vessel registry loads and the sort order of the watchlist extract."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import create_broadcasts_df, create_df, report
from wakeline.sources.tables import SCHEMAS
from wakeline.vessels.queries import watchlist_extract
from wakeline.vessels.registry import VesselRegistry

DAY_S = 86400


def test_registry_handles_late_repeated_and_corrected_loads(spark, tmp_path):
    registry = VesselRegistry(
        spark, str(tmp_path), create_df(spark, [(70, "cargo")], SCHEMAS["type_codes"])
    )

    def load_and_collect(*reports: dict) -> list[tuple]:
        registry.load(create_broadcasts_df(spark, reports))
        result_df = registry.read().select(
            "mmsi", "vessel_name", "vessel_group", "message_count"
        )
        return sorted(result_df.collect())

    second_day_reports = report(1, DAY_S, vessel_name="NEW"), report(2, DAY_S)
    load_and_collect(*second_day_reports)
    expected = [(1, "NEW", "cargo", 2), (2, None, "unknown", 1)]
    assert load_and_collect(report(1, vessel_name="OLD", vessel_type=70)) == expected
    assert load_and_collect(*second_day_reports) == expected
    assert load_and_collect(report(1, DAY_S)) == [(1, "OLD", "cargo", 2)]


@pytest.mark.usefixtures("as_if_large")
def test_watchlist_extract_is_sorted_across_files(spark, tables_dir):
    files = sorted(watchlist_extract(spark, tables_dir).inputFiles())
    table = pa.concat_tables(
        pq.read_table(path, columns=["mmsi", "timestamp"]) for path in files
    )
    assert len(files) > 1
    assert table == table.sort_by([("mmsi", "ascending"), ("timestamp", "ascending")])
