"""The physical plans have the properties that matter on large data."""

import datetime
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tests.builders import create_fixes_df, create_df, report
from wakeline.operators.crowds import join_in_blocks
from wakeline.plans.queries import build_lake, stale_downloads
from wakeline.reports import queries as reports
from wakeline.reports.index import filter_broadcasts_by_index, build_index
from wakeline.sources.tables import SCHEMAS, read_reports
from wakeline.tracks import queries as tracks
from wakeline.tracks.lines import to_lines
from wakeline.traffic import queries as traffic
from wakeline.vessels import queries as vessels
from wakeline.zones import areas
from wakeline.zones import queries as zones


@pytest.fixture
def executed_plan(spark, capsys):
    """Run a frame and return the text of the plan that adaptive execution ended with."""

    def plan_of(rows: DataFrame) -> str:
        rows.toArrow()
        rows.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield plan_of
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [
        tracks.clean_fixes,
        tracks.resample_tracks,
        traffic.cell_density,
        zones.zone_traffic,
    ],
    ids=lambda query: query.__name__,
)
def test_track_jobs_parse_the_reports_once_and_stay_parallel(
    spark, plain_tables_dir, executed_plan, query
):
    plan = executed_plan(query(spark, plain_tables_dir))
    (scan,) = re.findall(r"FileScan.*raw_reports.*", plan)
    assert "vessel_name" not in scan
    assert not re.search(
        "BatchEvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_a_search_computes_no_distances_or_cells(
    spark, plain_tables_dir, executed_plan
):
    plan = executed_plan(vessels.vessel_search(spark, plain_tables_dir))
    assert not re.search("Window|EvalPython|latitude", plan)


def test_the_index_puts_positions_in_order_only_once(
    spark, plain_tables_dir, executed_plan
):
    plan = executed_plan(build_index(reports.build_broadcasts(spark, plain_tables_dir)))
    assert plan.count("Exchange rangepartitioning") == 1


def test_dates_and_index_lookups_prune_the_lakes_partitions(
    spark, plain_tables_dir, executed_plan
):
    lake = build_lake(spark, plain_tables_dir)
    by_date = executed_plan(
        lake.broadcasts(start=datetime.date(2025, 1, 5)).filter("mmsi = 0")
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*2025-01-05", by_date)
        and "EqualTo(mmsi,0)" in by_date
    )
    busiest = lake.index().orderBy(desc("message_count")).first()
    condition = col("message_count") == busiest.message_count
    picked = executed_plan(
        filter_broadcasts_by_index(lake.broadcasts(), lake.index(), condition)
    )
    assert re.search(rf"PartitionFilters: \[[^]]*{busiest.date}", picked)


@pytest.mark.parametrize(
    "query",
    [reports.daily_index, reports.write_geoparquet, reports.track_segments],
    ids=lambda query: query.__name__,
)
def test_the_core_jobs_make_one_pass_over_the_raw_rows(
    spark, plain_tables_dir, monkeypatch, query
):
    raw = read_reports(spark, plain_tables_dir)
    n_read = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        reports, "read_reports", lambda *_: raw.mapInArrow(counting, raw.schema)
    )
    query(spark, plain_tables_dir).toArrow()
    assert n_read.value == raw.count()


def test_comparing_downloads_joins_no_local_bytes(
    spark, plain_tables_dir, executed_plan
):
    plan = executed_plan(stale_downloads(spark, plain_tables_dir))
    assert "raw_archives" not in plan and "hashpartitioning(url" not in plan


def test_lines_are_joined_in_one_step(spark, plain_tables_dir, executed_plan):
    plan = executed_plan(to_lines(tracks.read_fixes(spark, plain_tables_dir)))
    assert "listagg" in plan and "lambdafunction" not in plan


def test_areas_that_cover_their_tiles_pair_no_single_fix(spark, monkeypatch):
    def counted(*arguments):
        n_pairs.append(join_in_blocks(*arguments).count())
        return join_in_blocks(*arguments)

    n_pairs = []
    fixes = create_fixes_df(spark, [report(n % 2, n) for n in range(1000)])
    requests = [(n, 9.0, 11.0, 19.0, 21.0) for n in range(5)] + [
        (5, 10.01, 11.0, 19.0, 21.0)
    ]
    monkeypatch.setattr(areas, "join_in_blocks", counted)
    found = areas.search_areas(
        fixes, create_df(spark, requests, SCHEMAS["area_lookups"])
    )
    assert [row.n_fixes for row in found.collect()] == [500] * 10 and n_pairs == [10, 0]
