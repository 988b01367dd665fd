"""Tests for GeoTIFF reading and writing, checked against an independent encoder and decoder."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from canopygrid import Store
from canopygrid.plans import file_export, file_import, height_rasters
from canopygrid.schemas import BANDS
from canopygrid.sinks import geotiff as writer
from canopygrid.sinks.rasters import Rasters
from canopygrid.sources import geotiff as reader
from canopygrid.sources.tables import read_tables
from tests.compare import collect_sorted_rows
from tests.tables import BASE_TIMESTAMP, make_lidar_points, header, write_tables
from tests.tiffs import read_tiled_tiff, build_striped_tiff

RANDOM_SAMPLES = np.random.default_rng(1).integers(0, 2**16, (37, 45, 4), np.uint16)
PIXEL_COLUMNS = ("scene_id", "pix_row", "pix_col", *BANDS)


def to_pixel_rows(scene_id: int, samples: np.ndarray) -> list[tuple]:
    null_bands = [None] * (4 - samples.shape[2])
    return [
        (scene_id, *index, *samples[index].tolist(), *null_bands)
        for index in np.ndindex(samples.shape[:2])
    ]


def test_reads_scenes_in_all_supported_layouts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reader, "PIXELS_PER_READ", 300)
    monkeypatch.setattr(reader, "_CHUNKS_PER_BATCH", 3)
    layouts = [
        (RANDOM_SAMPLES, {"lines": 100}),
        (RANDOM_SAMPLES, {"order": ">", "planar": 2}),
        (RANDOM_SAMPLES, {"compression": 5, "lines": 30}),
        (RANDOM_SAMPLES // 30_000, {"compression": 5, "order": ">", "predictor": 2}),
        (
            RANDOM_SAMPLES[..., :3].astype(np.uint8),
            {"compression": 8, "predictor": 2, "planar": 2},
        ),
    ]
    for scene_id, (samples, layout) in enumerate(layouts):
        (tmp_path / f"{scene_id}.tif").write_bytes(
            build_striped_tiff(samples, **layout)
        )

    pixels = file_import.import_scene_folder(spark, tmp_path)
    expected = [
        row
        for scene_id, (image, _) in enumerate(layouts)
        for row in to_pixel_rows(scene_id, image)
    ]
    assert collect_sorted_rows(pixels, *PIXEL_COLUMNS) == expected
    assert pixels.where("x != 101 + 2 * pix_col OR y != 899 - 2 * pix_row").isEmpty()


def test_corrupt_files_are_reported_and_skipped(spark, tmp_path):
    valid_tiff = build_striped_tiff(RANDOM_SAMPLES, compression=8)
    # The corruption below is synthetic.
    files = {
        "1.tif": valid_tiff,
        "2.tif": valid_tiff[:-40],
        "3.tif": b"not an image",
        "4.tif": valid_tiff[:3000] + bytes(50) + valid_tiff[3050:],
        "5.txt": valid_tiff,
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)

    pixels = file_import.import_scene_folder(spark, tmp_path / "in", tmp_path / "out")
    store = Store(spark, tmp_path / "out")
    assert collect_sorted_rows(pixels, *PIXEL_COLUMNS) == to_pixel_rows(
        1, RANDOM_SAMPLES
    )
    assert collect_sorted_rows(
        store.read("scenes"), "scene_id", "srid", "band_count"
    ) == [(1, 28992, 4)]
    assert collect_sorted_rows(store.read("refused_scenes"), "scene_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_reads_ndvi_rasters_as_scanlines(spark, tmp_path):
    ndvi = RANDOM_SAMPLES[..., :1] % 256
    (tmp_path / "a_ndvi_only.tif").write_bytes(build_striped_tiff(ndvi))
    (tmp_path / "four_bands_ndvi_only.tif").write_bytes(
        build_striped_tiff(RANDOM_SAMPLES)
    )
    scanlines = file_import.import_ndvi_folder(spark, tmp_path)
    assert collect_sorted_rows(scanlines, "pix_row", "samples") == list(
        enumerate(ndvi[..., 0].tolist())
    )


@pytest.mark.parametrize("big", [False, True], ids=["classic", "big"])
def test_rotated_scene_with_empty_tiles_round_trips(spark, tmp_path, monkeypatch, big):
    if big:
        monkeypatch.setattr(writer, "CLASSIC_MAX_BYTES", 100)
    samples = RANDOM_SAMPLES.copy()
    samples[:16, :32] = 0
    source = write_tables(
        tmp_path / "tables",
        scenes=[header(8, 0, 10.5, 20.25, 45, 37, 4, 16, turn=(0.1, 0.2), srid=None)],
        scene_pixels=[row for row in to_pixel_rows(8, samples) if any(row[3:])] * 2,
    )
    scenes, pixels = read_tables(spark, source, "scenes", "scene_pixels")
    export_dir = tmp_path / "files"
    writer.write_geotiffs(
        Rasters(["scene_id"], BANDS, scenes, pixels), export_dir, tile_size=16
    )

    content = (export_dir / "8.tif").read_bytes()
    assert content[2] == 42 + big
    assert np.array_equal(read_tiled_tiff(content)[1], samples)
    reimported = file_import.import_scene_folder(spark, export_dir, tmp_path / "out")
    assert collect_sorted_rows(reimported, *PIXEL_COLUMNS) == to_pixel_rows(8, samples)
    header_columns = (
        "scene_id",
        "width_px",
        "height_px",
        "srid",
        "affine",
        "band_count",
        "sample_bits",
    )
    headers = Store(spark, tmp_path / "out").read("scenes")
    assert collect_sorted_rows(headers, *header_columns) == collect_sorted_rows(
        scenes, *header_columns
    )


def test_exported_height_files_match_manifest(spark, awkward, tmp_path):
    (tmp_path / "100.tif").write_text("from an earlier run")
    manifest = file_export.write_geotiff_files(spark, awkward, tmp_path).collect()

    pixels = pq.read_table(awkward / "height_pixels.parquet").to_pandas()
    assert (
        len(manifest) == pq.read_metadata(awkward / "height_rasters.parquet").num_rows
    )
    assert {file.name for file in tmp_path.iterdir()} == {
        row.file_name for row in manifest
    }
    for row in manifest:
        raster_pixels = pixels[pixels.raster_id == row.raster_id]
        codes = np.zeros((row.height_px, row.width_px, 1), np.uint8)
        codes[raster_pixels.pix_row, raster_pixels.pix_col, 0] = raster_pixels.code
        content = (tmp_path / row.file_name).read_bytes()
        tags, samples = read_tiled_tiff(content)
        assert np.array_equal(samples, codes)
        assert row[-3:] == (np.count_nonzero(codes), codes.sum(), len(content))
        assert tags[33550] + tags[33922] == (
            0.5,
            0.5,
            *[0] * 4,
            row.origin_x,
            row.origin_y,
            0,
        )
        assert (bytes(tags[42113]), tags[34735][-4:]) == (b"0\0", (3072, 0, 1, 28992))


def test_enriched_export_preserves_band_order(spark, tmp_path):
    source = write_tables(
        tmp_path,
        scenes=[header(1, 1, 0, 0, 2, 1, 4, 16)],
        scene_pixels=[(1, 0, 0, 7, 8, 50, 100), (1, 0, 1, 7, 8, 100, 50)],
        height_rasters=[header(5, 1, 0, 0, 1, 1)],
        height_pixels=[(5, 0, 0, 51)],
    )
    file_export.enriched_scenes_to_geotiffs(spark, source, tmp_path / "out")
    _, samples = read_tiled_tiff((tmp_path / "out" / "1.tif").read_bytes())
    assert samples.tolist() == [[[7, 8, 50, 100, 84, 51], [7, 8, 100, 50, 222, 0]]]


def test_point_cloud_export_writes_one_file_per_tile(spark, tmp_path):
    points = make_lidar_points(4, {(10, 20): 1.0, (11, 21): None, (13, 21): None})
    files = [
        (4, 1, 2020, "/scans/dune.LAZ", BASE_TIMESTAMP),
        (5, 1, 2020, "/scans/sea.LAZ", BASE_TIMESTAMP),
    ]
    source = write_tables(tmp_path, lidar_points=points, lidar_files=files)
    file_export.point_cloud_to_geotiffs(spark, source, tmp_path / "out", fill=True)
    content = (tmp_path / "out" / "4.tif").read_bytes()
    tags, samples = read_tiled_tiff(content)
    assert tags[33922][3:5] == (10, 21)
    assert np.array_equal(
        samples[..., 0], np.kron([[0, 51, 0, 0], [51, 0, 0, 0]], np.ones((2, 2)))
    )

    manifest = height_rasters.convert_survey_folder(
        spark, source, tmp_path / "all", fill=True
    )
    assert collect_sorted_rows(manifest, "tile_id", "n_pixels", "code_sum") == [
        (4, 8, 8 * 51),
        (5, 0, 0),
    ]
    file_export.export_geotiffs(
        spark, tmp_path / "all", tmp_path, name_column="raster_path"
    )
    assert (tmp_path / "4" / "dune.tif").read_bytes() == content


def test_rejects_height_files_with_wrong_bit_depth_or_nodata(spark, tmp_path):
    source = write_tables(
        tmp_path,
        height_rasters=[header(raster_id, 1, 0, 0, 1, 1) for raster_id in (1, 2, 3)],
        height_pixels=[(raster_id, 0, 0, 9) for raster_id in (1, 2, 3)],
    )
    headers, pixels = read_tables(spark, source, "height_rasters", "height_pixels")
    headers = headers.selectExpr(
        "*",
        "1 AS band_count",
        "IF(raster_id = 2, 16, 8) AS sample_bits",
        "IF(raster_id = 3, 255, 0) AS nodata",
    )
    writer.write_geotiffs(
        Rasters(["raster_id"], ["code"], headers, pixels), tmp_path / "files"
    )
    codes = file_import.import_height_folder(
        spark, tmp_path / "files", tmp_path / "out"
    )
    assert collect_sorted_rows(codes) == [(1, 0, 0, 9)]
    rejected = Store(spark, tmp_path / "out").read("refused_height_rasters")
    assert collect_sorted_rows(rejected, "raster_id", "reason") == [
        (2, "not_8_bit"),
        (3, "other_nodata"),
    ]


def test_export_splits_large_raster_into_multiple_files(spark, tmp_path):
    source = write_tables(
        tmp_path,
        lidar_points=make_lidar_points(4, {(0, 0): 1.0, (9_000_001, -800): 4.0}),
    )
    manifest = file_export.point_cloud_to_geotiffs(
        spark, source, tmp_path / "out", sheet_px=16
    )
    assert collect_sorted_rows(manifest, "file_name") == [
        ("4_0_0.tif",),
        ("4_100_1125000.tif",),
    ]
    tags, samples = read_tiled_tiff(
        (tmp_path / "out" / "4_100_1125000.tif").read_bytes()
    )
    assert tags[33922][3:5] == (9_000_000, -800)
    assert samples[..., 0].tolist() == [[0, 0, 102, 102]] * 2
