"""Tests that outlier detection is independent of block batching, using a synthetic point cloud."""

from __future__ import annotations

import numpy as np
import pytest

from canopygrid import Store
from canopygrid.operators.strays import with_outlier_flag
from canopygrid.plans.ingest import remove_stray_echoes
from canopygrid.schemas import TIMESTAMPED_POINTS_SCHEMA
from tests.compare import collect_sorted_rows
from tests.tables import BASE_TIMESTAMP, NON_FINITE_VALUES, write_tables
from tests.task_metrics import create_small_batch_session, collect_task_metrics

SHRUB_POINTS = [
    (1, 0.0, 0.0, z, point_class, BASE_TIMESTAMP)
    for z, point_class in enumerate((2, None, 1, 1))
]
HIGH_OUTLIER_POINTS = [(1, 0.0, 0.0, 50.0, 1, None)] * 2
NULL_TILE_POINTS = [(None, 0.0, 0.0, 50.0, 1, None)]
INVALID_POINTS = [
    (1, *coords, 1, BASE_TIMESTAMP)
    for non_finite in NON_FINITE_VALUES
    for coords in (
        (non_finite, 0.0, 50.0),
        (0.0, non_finite, 50.0),
        (1e300, 0.0, non_finite),
    )
]


@pytest.mark.parametrize(
    ("lot_rows", "metres", "least"), [(9999, 3, 3), (300, 3, 3), (999, 1.5, 1)]
)
def test_outliers_near_block_corners_match_brute_force(spark, lot_rows, metres, least):
    rng = np.random.default_rng(1)
    samples = np.unique(
        rng.integers((0, -12, -24, -12), (2, 24, 12, 12), (1200, 4)), axis=0
    )
    tile_ids = samples[:, 0]
    coords = samples[:, 1:] * 0.75
    within_radius = ((coords[:, None] - coords) ** 2).sum(axis=2) <= metres**2
    is_outlier = (within_radius & (tile_ids[:, None] == tile_ids)).sum(
        axis=1
    ) - 1 < least
    expected = sorted(
        2 * list(zip(tile_ids.tolist(), *coords.T.tolist(), is_outlier.tolist()))
    )

    schema = "tile_id long, x double, y double, z double"
    points_df = create_small_batch_session(spark, lot_rows).createDataFrame(
        [row[:4] for row in expected], schema
    )
    assert 0.1 < is_outlier.mean() < 0.9
    assert collect_sorted_rows(with_outlier_flag(points_df, metres, least)) == expected


@pytest.mark.parametrize(
    ("session", "clean", "strays", "broken"),
    [
        (
            "spark",
            NULL_TILE_POINTS + SHRUB_POINTS,
            HIGH_OUTLIER_POINTS,
            2 * INVALID_POINTS,
        ),
        (
            "shuffling_spark",
            NULL_TILE_POINTS + SHRUB_POINTS,
            HIGH_OUTLIER_POINTS,
            2 * INVALID_POINTS,
        ),
        ("spark", SHRUB_POINTS, [], []),
        ("spark", [], [], INVALID_POINTS),
        ("spark", [], [], []),
    ],
)
def test_each_row_is_retained_or_quarantined(
    request, tmp_path, session, clean, strays, broken
):
    spark = request.getfixturevalue(session)
    source = write_tables(tmp_path, lidar_points=clean + strays + broken)
    flagged_df = remove_stray_echoes(spark, source, tmp_path / "out")
    assert collect_sorted_rows(flagged_df) == [
        (*row[:-1], row in strays) for row in clean + strays
    ]

    valid_df, quarantine_df = map(
        Store(spark, tmp_path / "out").read, ("lidar_points", "quarantine")
    )
    assert (valid_df.columns, quarantine_df.columns) == (
        TIMESTAMPED_POINTS_SCHEMA.names,
        [*valid_df.columns, "reason"],
    )
    assert collect_sorted_rows(valid_df.drop("scanned_at")) == [
        row[:-1] for row in clean
    ]
    expected_reasons = [("not_finite",)] * len(broken) + [("stray",)] * len(strays)
    assert collect_sorted_rows(quarantine_df, "reason") == expected_reasons


def test_statically_empty_input_returns_no_rows(spark):
    points_df = spark.createDataFrame([], TIMESTAMPED_POINTS_SCHEMA).limit(0)
    assert with_outlier_flag(points_df, 3, 3).isEmpty()


def test_skewed_block_adds_only_one_scan(spark, tmp_path):
    source = write_tables(tmp_path, lidar_points=1000 * SHRUB_POINTS)
    session = create_small_batch_session(spark, 1000)
    metrics = collect_task_metrics(
        session, tmp_path, lambda: remove_stray_echoes(session, source)
    )
    assert (metrics.scanned == 1000 * len(SHRUB_POINTS)).sum() == 4


def test_default_session_writes_without_sorting_and_preserves_config(spark, tmp_path):
    source = write_tables(tmp_path, lidar_points=SHRUB_POINTS + HIGH_OUTLIER_POINTS)
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    collect_task_metrics(
        session, tmp_path, lambda: remove_stray_echoes(session, source)
    )
    event_log = (tmp_path / "events" / "tasks").read_text()
    assert (
        '"nodeName":"WriteFiles"' in event_log and '"nodeName":"Sort"' not in event_log
    )
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
