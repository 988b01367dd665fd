"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import struct
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from canopygrid import Store
from canopygrid.plans import enrichment_sql, file_import
from canopygrid.schemas import TABLE_SCHEMAS
from canopygrid.streaming import pixels, pixels_sql, points, points_sql
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import (
    make_lidar_points,
    header,
    make_las_file,
    write_table,
    write_tables,
)

STREAMS = {
    points.stream_cell_grid: ("lidar_points", points_sql.COUNTED_CELL_GRID),
    points.stream_scan_progress: ("lidar_points", points_sql.SCAN_PROGRESS),
    pixels.stream_site_mosaic: ("height_pixels", pixels_sql.MOSAIC_CENTRES),
    pixels.stream_enrich_scenes: ("scene_pixels", enrichment_sql.ENRICHED_SCENES),
    pixels.stream_scene_completeness: ("scene_pixels", pixels_sql.SCENE_COMPLETENESS),
}


@pytest.mark.parametrize("job", STREAMS)
def test_rows_are_processed_exactly_once(spark, awkward, tmp_path, stopping, job):
    streamed_table, reference_sql = STREAMS[job]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    source = {name: awkward / f"{name}.parquet" for name in TABLE_SCHEMAS} | {
        streamed_table: input_dir
    }
    rows = pq.read_table(awkward / f"{streamed_table}.parquet")

    def write_input_file(index: int) -> None:
        pq.write_table(rows[index::3], input_dir / f"{index}.parquet")

    write_input_file(0)
    job(spark, source, output_dir)
    # Clear Spark's commit log to simulate a crash right after the batch was written.
    for commit_file in (output_dir / "stream" / "commits").iterdir():
        commit_file.unlink()
    write_input_file(1)
    with stopping(1):
        job(spark, source, output_dir)
    write_input_file(2)
    assert_same_rows(
        job(spark, source, output_dir, files_per_batch=1),
        run_sql(reference_sql, awkward),
    )


def test_stream_starts_with_empty_input_directory(spark, tmp_path):
    assert points.stream_cell_grid(spark, {"lidar_points": tmp_path}).count() == 0


def test_stream_fails_to_resume_without_checkpoint(spark, awkward, tmp_path):
    Store(spark, tmp_path).commit(batch_no=3)
    with pytest.raises(FileNotFoundError, match="already applied"):
        points.stream_cell_grid(spark, awkward, tmp_path)


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        source = {"lidar_points": input_dir}
        future = pool.submit(
            points.stream_cell_grid, spark, source, output_dir, follow=True
        )
        try:
            for batch_id, height in enumerate((1.0, 5.0)):
                write_table(
                    tmp_path / "draft",
                    "lidar_points",
                    make_lidar_points(1, {(0, 0): height}),
                )
                (tmp_path / "draft").rename(input_dir / f"{batch_id}.parquet")
                deadline = time.monotonic() + 120
                while not (output_dir / "stream" / "commits" / str(batch_id)).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "height", "n_points") == [(5.0, 4)]


def test_pixels_that_cannot_be_enriched_are_quarantined(spark, tmp_path):
    source = write_tables(
        tmp_path,
        scenes=[header(1, 1, 0, 0, 1, 1, 4, 16), header(2, 1, 0, 0, 1, 1, 3, 16)],
        scene_pixels=[(scene_id, 0, 0, 1, 2, 3, 4) for scene_id in (1, 2, 3)],
        height_rasters=[],
        height_pixels=[],
    )
    pixels.stream_enrich_scenes(spark, source, tmp_path / "out")
    quarantine_df = Store(spark, tmp_path / "out").read("set_aside")
    assert collect_sorted_rows(quarantine_df, "scene_id", "reason") == [
        (2, "not_four_bands"),
        (3, "no_header"),
    ]


def test_imported_table_can_be_streamed_until_overwritten(spark, tmp_path):
    content = bytearray(
        make_las_file([(0, 0, 0, 2), (0, 0, 300, 1)], point_format=1, length=28)
    )
    # Use adjusted standard GPS time, with the first record at 2020-01-01 00:00:30 UTC.
    content[6] = 1
    struct.pack_into("<d", content, 227 + 20, 261_872_048)
    struct.pack_into("<d", content, 227 + 48, float("nan"))
    (tmp_path / "1.las").write_bytes(content)
    import_dir = tmp_path / "tables [1]"
    grid_dir = tmp_path / "grid"
    file_import.import_point_folder(spark, tmp_path, import_dir)

    timestamps_df = (
        Store(spark, import_dir)
        .read("lidar_points")
        .selectExpr("unix_seconds(scanned_at)")
    )
    assert collect_sorted_rows(timestamps_df) == [(None,), (1_577_836_830,)]
    assert collect_sorted_rows(
        points.stream_scan_progress(spark, import_dir), "n_ground"
    ) == [(1,)]
    assert collect_sorted_rows(
        points.stream_cell_grid(spark, import_dir, grid_dir), "height", "n_points"
    ) == [(3, 2)]
    file_import.import_point_folder(spark, tmp_path, import_dir)
    with pytest.raises(ValueError, match="rewritten"):
        points.stream_cell_grid(spark, import_dir, grid_dir)
