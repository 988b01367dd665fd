"""Tests that bound task input size and shuffle volume, using random pixels and LiDAR points."""

from __future__ import annotations

import itertools
import random

import pytest

from canopygrid.plans import enrichment, ingest, learning, vegetation
from tests.tables import (
    BASE_TIMESTAMP,
    make_feature_collection,
    header,
    polygon,
    rectangle,
    write_tables,
)
from tests.task_metrics import create_small_batch_session, collect_task_metrics

GRID_SIZE = 300
N_ROWS = GRID_SIZE * GRID_SIZE
BATCH_ROWS = 10_000


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Write a scene, height raster and LiDAR tile with the same extent and ``N_ROWS`` rows each."""
    randrange = random.Random(1).randrange
    cells = list(itertools.product(range(GRID_SIZE), repeat=2))
    return write_tables(
        tmp_path_factory.mktemp("site"),
        scenes=[header(1, 1, 0, 0, GRID_SIZE, GRID_SIZE, 4, 16)],
        scene_pixels=[
            (1, *cell, *(randrange(1, 2048) for _ in range(4))) for cell in cells
        ],
        height_rasters=[header(2, 1, 0, 0, GRID_SIZE, GRID_SIZE)],
        height_pixels=[(2, *cell, randrange(1, 256)) for cell in cells],
        crop_shapes=[
            (
                3,
                1,
                "a.geojson",
                make_feature_collection(polygon(rectangle(1, -149, 149, -1))),
            )
        ],
        crop_list=[("1", "2", "3")],
        lidar_files=[(4, 1, 2020, "a.LAZ", BASE_TIMESTAMP)],
        lidar_points=[
            (
                4,
                (500 * c + randrange(500)) / 1000,
                -(500 * r + randrange(500)) / 1000,
                randrange(9000) / 1000,
                1,
            )
            for r, c in cells
        ],
    )


@pytest.fixture
def tasks(spark, site, tmp_path):
    def measure_job(job, batch_rows: int = BATCH_ROWS):
        session = create_small_batch_session(spark, batch_rows)
        return collect_task_metrics(
            session, tmp_path, lambda: job(session, site).toArrow()
        )

    return measure_job


def test_clustering_task_input_is_bounded_by_batch_size(tasks):
    assert tasks(learning.pixel_clusters, 4000).read.max() < 40 * N_ROWS


def test_height_model_task_input_is_bounded_by_batch_size(tasks):
    assert tasks(learning.height_from_bands, 4000).read.max() < 40 * N_ROWS


def test_enrichment_shuffle_bytes_per_pixel_are_bounded(tasks):
    assert tasks(enrichment.enrich_scenes, N_ROWS).shuffled.sum() < 35 * N_ROWS


def test_outlier_detection_shuffle_bytes_per_point_are_bounded(tasks):
    assert tasks(ingest.remove_stray_echoes, N_ROWS).shuffled.sum() < 20 * N_ROWS


def test_outlier_removal_scans_input_three_times_and_output_once(tasks):
    assert tasks(ingest.remove_stray_echoes, N_ROWS).scanned.sum() < 4.1 * N_ROWS


def test_colourisation_shuffle_bytes_per_point_are_bounded(tasks):
    assert tasks(vegetation.colourise_points, N_ROWS).shuffled.sum() < 35 * N_ROWS
