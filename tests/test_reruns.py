"""Tests for batch job recovery, idempotent reruns and input changes."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from canopygrid import Store
from canopygrid.plans import (
    enrichment,
    enrichment_sql,
    height_rasters,
    height_rasters_sql,
    ingest,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.tables import BASE_TIMESTAMP, make_lidar_points, write_table, write_tables


def test_grid_is_reused_only_if_complete_and_up_to_date(spark, tmp_path, stopping):
    source = write_tables(
        tmp_path / "in", lidar_points=make_lidar_points(1, {(0, 0): 1.0})
    )

    def run_job() -> tuple[list, list]:
        cells_df = height_rasters.point_cloud_to_cell_grid(
            spark, source, tmp_path / "out"
        )
        return collect_sorted_rows(cells_df, "height"), cells_df.inputFiles()

    with stopping(1):
        run_job()
    first_result = run_job()
    assert first_result[0] == [(1.0,)]
    assert run_job() == first_result
    write_tables(source, lidar_points=make_lidar_points(1, {(0, 0): 2.0, (0, 1): 3.0}))
    assert run_job()[0] == [(2.0,), (3.0,)]


@pytest.mark.parametrize(
    ("job", "sql", "stages"),
    [
        (
            height_rasters.point_cloud_to_height_raster,
            height_rasters_sql.HEIGHT_RASTER,
            ["cells"],
        ),
        (
            enrichment.points_to_enriched_scenes,
            enrichment_sql.SCENES_WITH_NEWEST_HEIGHTS,
            ["cells", "tile_rasters"],
        ),
    ],
    ids=["main job", "whole chain"],
)
def test_restart_reuses_checkpointed_stages(
    spark, awkward, tmp_path, stopping, job, sql, stages
):
    def list_checkpoint_dirs() -> list[list[str]]:
        return [
            Store(spark, tmp_path / "checkpoint").folders(stage) for stage in stages
        ]

    with stopping(len(stages) + 1):
        job(spark, awkward, tmp_path)
    dirs_before = list_checkpoint_dirs()
    assert Store(spark, tmp_path).names == []
    assert_same_rows(job(spark, awkward, tmp_path), run_sql(sql, awkward))
    assert list_checkpoint_dirs() == dirs_before


def test_restart_skips_converted_files(spark, awkward, tmp_path, stopping):
    with stopping(2):
        height_rasters.convert_survey_folder(spark, awkward, tmp_path, batches=2)
    committed_dirs = set(Store(spark, tmp_path).folders("pixels"))

    summary_df = height_rasters.convert_survey_folder(spark, awkward, tmp_path)
    assert_same_rows(summary_df, run_sql(height_rasters_sql.CONVERTED_FILES, awkward))
    store = Store(spark, tmp_path)
    assert set() < committed_dirs < set(store.folders("pixels"))
    assert store.read("pixels").count() == sum(
        row.n_pixels for row in summary_df.collect()
    )


def test_reingestion_overwrites_only_affected_tiles(spark, tmp_path):
    first_batch = [
        (tile_id, x, 0.0, 1.0, 2) for tile_id in range(8) for x in (1.0, None)
    ]
    second_batch = [(3, 5.0, 0.0, float("nan"), 2), (4, float("inf"), 0.0, 1.0, 2)]
    for name, points in (("first", first_batch), ("second", second_batch)):
        source = write_tables(tmp_path / name, lidar_points=points, lidar_files=[])
        ingest.ingest_points(spark, source, tmp_path / "out")

    store = Store(spark, tmp_path / "out")
    unchanged_tiles = (0, 1, 2, 5, 6, 7)
    expected_valid = [(tile_id, 1.0, 1.0) for tile_id in unchanged_tiles] + [
        (3, 5.0, None)
    ]
    expected_rejected = [
        (tile_id, "position_missing") for tile_id in unchanged_tiles
    ] + [(4, "position_not_finite")]
    assert collect_sorted_rows(
        store.read("lidar_points"), "tile_id", "x", "z"
    ) == sorted(expected_valid)
    assert collect_sorted_rows(store.read("quarantine"), "tile_id", "reason") == sorted(
        expected_rejected
    )


def test_changing_fill_option_reprocesses_file(spark, tmp_path):
    points = make_lidar_points(1, {(0, 0): 4.0, (1, 0): None})
    files = [(1, 1, 2020, "a.LAZ", BASE_TIMESTAMP)]
    source = write_tables(tmp_path, lidar_points=points, lidar_files=files)
    for fill, code_sum in [(False, 4 * 103), (True, 8 * 102)]:
        summary_df = height_rasters.convert_survey_folder(
            spark, source, tmp_path / "out", fill=fill
        )
        assert collect_sorted_rows(summary_df, "code_sum") == [(code_sum,)]
        assert Store(spark, tmp_path / "out").read("pixels").count() == 8


def test_detects_modified_input_file_with_same_size(spark, tmp_path):
    part_file = tmp_path / "lidar_points.parquet" / "part.parquet"
    file_sizes = set()
    for height in (4.0, 8.0):
        write_table(part_file, "lidar_points", make_lidar_points(1, {(0, 0): height}))
        os.utime(part_file.parent, (0, 0))
        file_sizes.add(part_file.stat().st_size)
        cells_df = height_rasters.point_cloud_to_cell_grid(
            spark, tmp_path, tmp_path / "out"
        )
        assert collect_sorted_rows(cells_df, "height") == [(height,)]
    assert len(file_sizes) == 1
