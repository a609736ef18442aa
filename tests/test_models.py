"""Tests that models beat simple baselines on held-out rows and handle missing training data."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    create_broadcasts_df,
    create_fixes_df,
    create_df,
    report,
    create_zones_df,
)
from tests.by_hand import distance_m
from tests.compare import to_arrow_table, assert_same_rows, run_sql
from wakeline.models import queries
from wakeline.models.anomalies import score_tracks
from wakeline.models.behaviour import FEATURES, cluster_days, compute_daily_features
from wakeline.models.classify import predict_groups, predict_status
from wakeline.sources.tables import SCHEMAS
from wakeline.statements import render_statement

SPLIT_BY_MMSI_EXPR = "if(mmsi % 5 = 0, 'test', 'train') AS split"


@pytest.fixture
def checked(spark, large_tables_dir):
    """Return a runner that checks a query's SQL-computable columns and returns its full result."""

    def run_and_validate(query, sql: str) -> pd.DataFrame:
        actual = to_arrow_table(query(spark, large_tables_dir))
        expected = run_sql(large_tables_dir, sql)
        assert_same_rows(actual.select(expected.column_names), expected)
        return actual.to_pandas()

    return run_and_validate


def test_vessel_group_model_beats_baseline_on_unseen_vessels(checked):
    df = checked(
        queries.vessel_group_model,
        f"""SELECT mmsi, day, {SPLIT_BY_MMSI_EXPR}, nullif(vessel_group, 'unknown') AS label
            FROM ({render_statement("fixes")}) JOIN ({render_statement("registry")}) USING (mmsi)
            GROUP BY ALL HAVING count(*) >= 10""",
    )
    assert df.predicted.isin(df.label[df.split == "train"].dropna()).all()
    for _, split_df in df.dropna().groupby("split"):
        assert (
            split_df.label == split_df.predicted
        ).mean() >= split_df.label.value_counts(normalize=True).max() + 0.2


def test_status_model_beats_baseline_on_unseen_vessels(checked):
    df = checked(
        queries.status_model,
        f"""SELECT mmsi, timestamp, {SPLIT_BY_MMSI_EXPR}, if(status IN (0, 1, 5, 7), status, NULL) AS label
            FROM ({render_statement("fixes")})""",
    )
    assert df.predicted.isin([0, 1, 5, 7]).all()
    test_df = df[df.split == "test"].dropna()
    is_correct = test_df.label == test_df.predicted
    assert (
        1 - is_correct.mean()
        <= (1 - test_df.label.value_counts(normalize=True).max()) / 4
    )
    assert is_correct.groupby(test_df.label).mean().min() >= 0.7


def test_position_forecast_beats_baseline_after_cutoff(checked):
    df = checked(
        queries.position_forecast,
        f"""WITH points AS ({render_statement("resampled")})
            SELECT now.mmsi, now.tick, if(now.tick < '2024-12-31 23:30', 'train', 'test') AS split,
                   now.latitude, now.longitude,
                   later.latitude AS actual_lat, later.longitude AS actual_lon
            FROM points AS now
            JOIN points AS past
              ON past.mmsi = now.mmsi AND past.tick = now.tick - INTERVAL 10 MINUTE
            LEFT JOIN points AS later
              ON later.mmsi = now.mmsi AND later.tick = now.tick + INTERVAL 30 MINUTE""",
    )
    assert (
        df.predicted_lat.between(-90, 90).all()
        and df.predicted_lon.between(-180, 180).all()
    )
    displacement_m = distance_m(df.latitude, df.longitude, df.actual_lat, df.actual_lon)
    error_m = distance_m(
        df.predicted_lat, df.predicted_lon, df.actual_lat, df.actual_lon
    )
    eval_mask = (df.split == "test") & (displacement_m >= 1000)
    assert error_m[eval_mask].median() <= displacement_m[eval_mask].median() / 4


def test_arrival_time_model_beats_baseline_after_cutoff(checked):
    df = checked(
        queries.arrival_time_model,
        f"""SELECT mmsi, timestamp, to_zone, if(arrival < '2025-01-01', 'train', 'test') AS split,
                   date_diff('second', timestamp, arrival) AS remaining_s
            FROM ({render_statement("fixes")}) JOIN ({render_statement("voyages")}) USING (mmsi)
            WHERE departure < timestamp AND timestamp < arrival""",
    )
    assert df.predicted_s.between(0, 1e9).all()
    baseline_s = df.remaining_s[df.split == "train"].median()
    for _, split_df in df.groupby("split"):
        median_error_s = (split_df.predicted_s - split_df.remaining_s).abs().median()
        assert (
            median_error_s <= 0.7 * (baseline_s - split_df.remaining_s).abs().median()
        )


def test_behaviour_clusters_are_compact(checked):
    df = checked(
        queries.behaviour_clusters,
        f"""SELECT mmsi, day, sum(if(is_leg, step_m, 0)) AS distance_m, avg(sog) AS sog_mean,
                   max(sog) AS sog_max, avg((sog < 0.5)::INTEGER) AS still_share
            FROM ({render_statement("linked_fixes")}) GROUP BY ALL HAVING count(sog) >= 10""",
    )
    features = df[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(df.cluster).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert squared_distances[np.arange(len(df)), df.cluster].sum() <= 0.4 * scaled.size
    assert (squared_distances.argmin(axis=1) == df.cluster).mean() >= 0.95


def test_models_handle_minimal_or_empty_training_data(spark):
    reports = [
        report(mmsi, 60 * n, sog=0, status=5 if mmsi == 1 else 0)
        for mmsi in (1, 5)
        for n in range(10)
    ]
    fixes_df = create_fixes_df(spark, reports)
    empty_codes_df = create_df(spark, [], SCHEMAS["type_codes"])
    assert [
        row.predicted
        for row in predict_groups(
            fixes_df, create_broadcasts_df(spark, reports), empty_codes_df
        ).collect()
    ] == [None] * 2
    assert {
        row.predicted
        for row in predict_status(fixes_df, create_zones_df(spark, [])).collect()
    } == {5}
    assert [
        row.cluster for row in cluster_days(compute_daily_features(fixes_df)).collect()
    ] == [0, 0]


def test_injected_anomalies_score_highest_with_correct_cause(spark):
    def make_trip(
        mmsi: int, step_s: int = 600, direction: int = 1, lon: float = 20.03
    ) -> list[dict]:
        return [
            report(
                mmsi,
                step_s * n,
                10 + direction * (n - 15) * 0.03,
                lon + direction * (n - 15) * 0.001,
            )
            for n in range(30)
        ]

    reports = [fix for mmsi in range(20) for fix in make_trip(mmsi)]
    reports += (
        make_trip(20, step_s=200) + make_trip(21, direction=-1) + make_trip(22, lon=22)
    )
    groups_df = create_df(
        spark, [(mmsi, "cargo") for mmsi in range(23)], "mmsi int, vessel_group string"
    )
    ranked = (
        score_tracks(create_fixes_df(spark, reports), groups_df)
        .orderBy("score")
        .collect()
    )
    assert {row.mmsi: row.main_cause for row in ranked[20:]} == {
        20: "speed",
        21: "course",
        22: "route",
    }
    assert ranked[20].score > 10 * ranked[19].score
