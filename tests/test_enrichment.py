"""Tests that scene heights do not depend on the mosaic join strategy. All rows are synthetic."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.functions import spark_partition_id

from canopygrid.functions.bands import ndvi_byte
from canopygrid.operators.scenes import (
    SCENE_PIXEL_KEY,
    plan_shuffle,
    build_six_band_pixels,
)
from canopygrid.plans.enrichment import enrich_scenes
from canopygrid.plans.mosaics import read_mosaic
from canopygrid.sources.tables import read_tables
from tests.compare import collect_sorted_rows
from tests.tables import header, write_tables
from tests.task_metrics import create_small_batch_session

GREEN_PIXEL = (1, 2, 50, 100)
HEIGHT_TABLES = {
    "height_rasters": [header(raster_id, 1, 0, 0, 2, 1) for raster_id in (7, 8)],
    "height_pixels": [
        (7, 0, 0, 10),
        (7, 0, 1, 0),
        (8, 0, 0, 20),
        (8, 0, 1, 30),
        (8, None, 0, 40),
    ],
}


@pytest.mark.parametrize("header_copies", [1, 2])
def test_pixels_with_nulls_are_deduplicated_and_enriched(
    spark, tmp_path, header_copies
):
    scenes = [header(1, 1, 0, 0, 3, 1, 4, 16), header(2, None, 0, 0, 1, 1, 4, 16)]
    pixel_keys = [
        (1, 0, 0),
        (1, 0, 2),
        (1, None, 0),
        (1, None, 1),
        (2, 0, 0),
        (3, 0, 0),
        (None, 0, 0),
    ]
    pixels = [(*key, *GREEN_PIXEL) for key in pixel_keys] + [(1, 0, 1, 1, 2, 3, None)]
    write_tables(
        tmp_path,
        scenes=scenes * header_copies,
        scene_pixels=pixels * 2,
        **HEIGHT_TABLES,
    )
    assert collect_sorted_rows(
        enrich_scenes(spark, tmp_path), *SCENE_PIXEL_KEY, "ndvi", "height_code"
    ) == [
        (1, None, 0, 84, 0),
        (1, None, 1, 84, 0),
        (1, 0, 0, 84, 10),
        (1, 0, 1, None, 30),
        (1, 0, 2, 84, 0),
        (2, 0, 0, 84, 0),
    ]


def test_conflicting_scene_headers_yield_one_row_per_pixel(spark, tmp_path):
    scenes = [header(1, 1, west, 0, 2, 1, 4, 16) for west in (0, 100, 200)]
    pixels = [(1, 0, column, *GREEN_PIXEL) for column in (0, 1)]
    write_tables(tmp_path, scenes=scenes, scene_pixels=pixels, **HEIGHT_TABLES)
    assert collect_sorted_rows(
        enrich_scenes(spark, tmp_path), "pix_col", "height_code"
    ) == [(0, 10), (1, 30)]


def test_empty_height_tables_yield_nodata_codes(spark, tmp_path):
    scenes = [header(1, 1, 0, 0, 1, 1, 4, 16)]
    pixels = [(1, 0, 0, *GREEN_PIXEL)]
    write_tables(
        tmp_path, scenes=scenes, scene_pixels=pixels, **dict.fromkeys(HEIGHT_TABLES, [])
    )
    assert collect_sorted_rows(enrich_scenes(spark, tmp_path)) == [
        (1, 0, 0, *GREEN_PIXEL, 84, 0)
    ]


def test_no_shuffle_plan_when_mosaic_is_much_larger_than_scenes(spark, tmp_path):
    scenes = [header(1, 1, 0, 0, 100, 100, 4, 16)]
    rasters = [header(7, 1, 0, 0, 100, 100)]
    write_tables(tmp_path, scenes=scenes, height_rasters=rasters)
    headers = read_tables(spark, tmp_path, "scenes", "height_rasters")
    assert plan_shuffle(*headers, n_pixels=10_000) is not None
    assert plan_shuffle(*headers, n_pixels=100) is None


def test_overlapping_scenes_do_not_skew_partitions(spark, tmp_path):
    pixel_keys = itertools.product(range(80), range(16), range(16))
    write_tables(
        tmp_path,
        scenes=[header(scene_id, 1, 0, 0, 16, 16, 4, 16) for scene_id in range(80)],
        scene_pixels=[(*key, *GREEN_PIXEL) for key in pixel_keys],
        **HEIGHT_TABLES,
    )
    session = create_small_batch_session(spark, 4000)
    scenes, pixels, rasters = read_tables(
        session, tmp_path, "scenes", "scene_pixels", "height_rasters"
    )
    shuffle_plan = plan_shuffle(scenes, rasters, pixels.count())
    mosaic = read_mosaic(session, tmp_path)
    stacked = build_six_band_pixels(scenes, pixels, mosaic, ndvi_byte(), shuffle_plan)
    partition_sizes = [
        size for _, size in stacked.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80 * 16 * 16
    assert max(partition_sizes) <= 4000
