"""Tests for auxiliary job outputs and job options."""

from __future__ import annotations

from datetime import timedelta

import pytest
from canopygrid.operators.mosaic import unpack_blocks
from canopygrid.plans import (
    enrichment,
    mosaics,
)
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

GEOMETRY_COLUMNS = (
    "width_px",
    "height_px",
    "affine.c",
    "affine.f",
    "affine.a",
    "affine.e",
)
SAMPLE_FORMAT_COLUMNS = ("band_count", "sample_bits")
MOSAIC_HEADER = (12, 8, 0, 4, 0.5, -0.5, 1, 8)
REJECTED_SHAPES = [
    (2, "nothing_to_crop"),
    (3, "degrees"),
    (4, "other_crs"),
    (5, "unreadable"),
]


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    overlapping = polygon(rectangle(0.7, 2.2, 3.9, 5))
    disjoint = polygon(rectangle(50, 50, 60, 60))
    geojson_docs = [
        make_feature_collection(overlapping),
        make_feature_collection(disjoint),
    ]
    geojson_docs += [
        make_feature_collection(overlapping, crs=None),
        make_feature_collection(overlapping, crs="EPSG:3857"),
        None,
    ]
    return write_tables(
        tmp_path_factory.mktemp("site"),
        lidar_points=make_lidar_points(1, {(5, 7): 1.0, (6, 9): None}),
        height_rasters=[
            header(1, 1, 0, 4, 4, 4, stored=BASE_TIMESTAMP - timedelta(days=1)),
            header(2, 1, 4, 1, 4, 2),
        ],
        height_pixels=[(1, 1, 2, 40), (2, 1, 3, 50)],
        scenes=[
            header(1, 1, -2, 8, 5, 5, 4, 16, step=2),
            header(2, 1, -2, 8, 5, 5, 3, 8, step=2),
            header(3, 1, -2, 8, 5, 5, 4, 16, step=2, srid=None),
        ],
        scene_pixels=[(scene_id, 2, 1, 1, 2, 3, 4) for scene_id in (1, 2, 3)],
        ndvi_rasters=[header(1, 1, 0, 4, 1, 1), header(2, 1, 0, 4, 1, 1, srid=4326)],
        ndvi_lines=[(1, 0, [9])],
        crop_shapes=[
            (shape_id, 1, "a.geojson", doc)
            for shape_id, doc in enumerate(geojson_docs, 1)
        ],
    )


def test_unpack_blocks_restores_mosaic(spark, site):
    blocks_df = mosaics.mosaic_blocks(spark, site, block_size=5)
    assert collect_sorted_rows(unpack_blocks(blocks_df, "site_id", 5)) == [
        (1, 1, 2, 40),
        (1, 7, 11, 50),
    ]


def test_merge_includes_last_file_when_drop_last_is_false(spark, site):
    merged_df = mosaics.merge_tile_folder(
        spark, site, pattern="r?.tif", drop_last=False
    )
    assert collect_sorted_rows(merged_df) == [(1, 2, None, 0, 4, 12, 8, 2, 90)]


def test_ndvi_supports_custom_bands_and_disabling_wraparound(spark, site):
    ndvi_df = enrichment.ndvi_only_rasters(spark, site, red="b1", infrared="b2")
    enriched_df = enrichment.enrich_scenes(
        spark, site, red="b4", infrared="b1", wrap=False
    )
    assert (
        collect_sorted_rows(ndvi_df, "ndvi"),
        collect_sorted_rows(enriched_df, "ndvi"),
    ) == ([(84,), (84,)], [(0,)])
