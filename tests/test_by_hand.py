"""Tests that check reports against hand-computed results on small inputs."""

from __future__ import annotations

import math

import pytest

from canopygrid import Store
from canopygrid.plans import cropping, ingest, mosaics, vegetation
from canopygrid.plans.height_rasters import point_cloud_to_cell_grid
from tests.compare import collect_sorted_rows
from tests.tables import (
    BASE_TIMESTAMP,
    make_feature_collection,
    header,
    polygon,
    rectangle,
    write_tables,
)


def assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]


def make_tile_file_rows(*tile_ids: int) -> list[tuple]:
    return [
        (tile_id, 1, 2020, f"{tile_id}.LAZ", BASE_TIMESTAMP) for tile_id in tile_ids
    ]


@pytest.fixture(scope="module")
def two_scenes(tmp_path_factory):
    """Write scenes of 1 m pixels east of (0, 1). NDVI: May 0.5, 0, nodata; June 0.5, -0.5, 0.8."""
    samples = {2: [(10, 30), (20, 20), (0, 0)], 1: [(10, 30), (30, 10), (10, 90)]}
    paths = {2: "/p/20200501_100000.tif", 1: "/p/20200601_100000.tif"}
    features = [
        None,
        polygon(rectangle(0, 0, 2, 1)),
        polygon(rectangle(1.2, -4, 2.6, 0.7)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("two_scenes"),
        scenes=[
            header(scene_id, 1, 0, 1, 3, 1, 4, 16, step=1.0, path=paths[scene_id])
            for scene_id in paths
        ],
        scene_pixels=[
            (scene_id, 0, n, 0, 0, *samples[scene_id][n])
            for scene_id in paths
            for n in range(3)
        ]
        * 2,
        crop_shapes=[
            (1, 1, "a.geojson", make_feature_collection(*features)),
            (2, 9, "elsewhere.geojson", make_feature_collection(features[2])),
            (
                3,
                9,
                "touching.geojson",
                make_feature_collection(polygon(rectangle(3, 0, 4, 1))),
            ),
        ],
    )


def test_crop_windows(spark, two_scenes):
    windows = collect_sorted_rows(
        cropping.crop_windows(spark, two_scenes).filter("scene_id = 1")
    )
    assert windows == [(1, 1, True, 0, 0, 3, 1, 0, 1), (2, 1, False, 0, 1, 2, 1, 1, 1)]


def test_ndvi_change_aggregates_samples_and_orders_by_acquisition_time(
    spark, two_scenes
):
    change = vegetation.ndvi_change(spark, two_scenes)
    actual = collect_sorted_rows(
        change, "scene_id", "ndvi", "prev_scene_id", "ndvi_delta"
    )
    assert_rows_approx_equal(
        actual, [(1, 80 / 180, 2, 80 / 180 - 0.25), (2, 0.25, None, None)]
    )


def test_greenest_composite(spark, two_scenes):
    composite = vegetation.greenest_composite(spark, two_scenes)
    actual = collect_sorted_rows(
        composite, "square_x", "scene_id", "b4", "ndvi", "n_scenes"
    )
    assert_rows_approx_equal(actual, [(0, 1, 30, 0.5, 2), (1, 1, 90, 0.8, 1)])


def test_zonal_ndvi_series(spark, two_scenes):
    series = vegetation.zonal_ndvi_series(spark, two_scenes).drop("shape_id", "shot_at")
    first_zone_rows = [(1, 1, 2, 0, -0.5, 0.5), (1, 2, 2, 0.25, 0, 0.5)]
    assert_rows_approx_equal(
        collect_sorted_rows(series),
        [*first_zone_rows, (2, 1, 2, 0.15, -0.5, 0.8), (2, 2, 1, 0, 0, 0)],
    )


def test_zonal_heights_and_tree_crowns(spark, tmp_path):
    low = 51**2 / 2550
    mid = 102**2 / 2550
    high = 153**2 / 2550
    zones = make_feature_collection(
        polygon(rectangle(0, -1, 2, 0)), polygon(rectangle(50, 0, 51, 1))
    )
    codes = {0: 52, 1: 52, 2: 103, 3: 154, 6: 103, 9: 103, 13: 103}
    source = write_tables(
        tmp_path,
        height_rasters=[header(1, 1, 0, 0, 14, 1)],
        height_pixels=[(1, 0, column, code) for column, code in codes.items()],
        crop_shapes=[(1, 1, "a.geojson", zones)],
    )
    assert_rows_approx_equal(
        collect_sorted_rows(vegetation.zonal_height_stats(spark, source)),
        [
            (1, 0, 4, 2, (2 * low + mid + high) / 4, (low + mid) / 2, high),
            (1, 1, 0, 0, None, None, None),
        ],
    )
    assert_rows_approx_equal(
        collect_sorted_rows(mosaics.tree_crowns(spark, source)),
        [
            (1, 1.75, -0.25, high, 1, (3 * mid + high) / 4),
            (1, 6.75, -0.25, mid, 0.25, mid),
        ],
    )


def test_outlier_is_flagged_even_when_duplicated(spark, tmp_path):
    inliers = [(1, 0.0, 0.0, z, 1 if z else 2) for z in (0.0, 1.0, 2.0, 3.0)]
    points = [
        *inliers,
        *[(1, 0.0, 0.0, 4.001, 1)] * 5,
        (1, 0.0, 0.0, None, 1),
        (2, 0.0, 0.0, 1.0, 1),
    ]
    source = write_tables(tmp_path, lidar_points=points)
    output = tmp_path / "out"
    outliers = ingest.remove_stray_echoes(spark, source, output).filter("stray")
    assert collect_sorted_rows(outliers, "tile_id", "z") == [(1, 4.001)] * 5 + [
        (2, 1.0)
    ]
    assert collect_sorted_rows(point_cloud_to_cell_grid(spark, output), "height") == [
        (3.0,)
    ]
    assert (
        Store(spark, output).read("quarantine").filter("reason = 'not_finite'").count()
        == 1
    )
