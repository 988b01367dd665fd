"""Tests for jobs that read upstream jobs' output, checked against hand-computed results."""

from __future__ import annotations

import pytest
from canopygrid.plans import enrichment
from canopygrid.plans.height_rasters import convert_survey_folder
from tests.compare import collect_sorted_rows
from tests.tables import (
    BASE_TIMESTAMP,
    make_feature_collection,
    make_lidar_points,
    header,
    polygon,
    rectangle,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write tiles with codes 51 and 102 that overlap from x = 1 to 2, under a 1 m pixel scene."""
    east_geojson = make_feature_collection(polygon(rectangle(1, -1, 9, 0)))
    return write_tables(
        tmp_path_factory.mktemp("chains"),
        lidar_points=make_lidar_points(1, {(0, 0): 1.0, (1, 0): 1.0})
        + make_lidar_points(2, {(1, 0): 4.0, (2, 0): 4.0}),
        lidar_files=[
            (1, 7, 2020, "/s/west.LAZ", BASE_TIMESTAMP),
            (2, 7, 2020, "/s/east.LAZ", BASE_TIMESTAMP),
        ],
        crop_shapes=[
            (5, 7, "/b/east.geojson", east_geojson),
            (
                6,
                8,
                "/b/misfiled.geojson",
                make_feature_collection(polygon(rectangle(0, -1, 1, 0))),
            ),
            (7, 7, "/b/broken.geojson", east_geojson[:-1]),
        ],
        scenes=[header(3, 7, 0, 0, 3, 1, 4, 16, step=1.0, path="/p/may.tif")],
        scene_pixels=[(3, 0, column, 7 + column, 8, 50, 100) for column in range(3)],
        height_rasters=[header(4, 9, 0, 0, 6, 2, path="/h/old.tif")],
        height_pixels=[(4, 1, column, 10 + column) for column in range(6)] * 2,
        crop_list=[
            ("may.tif", "/h/old.tif", "misfiled.geojson"),
            ("3", "4", "5"),
            ("may.tif", "olt.tif", "5"),
            ("june.tif", "4", "5"),
            ("may.tif", "4", "broken.geojson"),
        ],
    )


@pytest.fixture(scope="module")
def tiles(spark, tables):
    convert_survey_folder(spark, tables, tables / "tiles")
    return tables / "tiles"


def test_ndvi_height_stack_reads_upstream_ndvi_rasters(spark, tables, tiles, tmp_path):
    enrichment.ndvi_only_rasters(spark, tables, tmp_path)
    stack = enrichment.ndvi_height_stack(spark, [tmp_path, tiles])
    assert collect_sorted_rows(stack) == [
        (3, 0, 0, 84, 51),
        (3, 0, 1, 84, 51),
        (3, 0, 2, 84, 102),
    ]
