"""Tests for input table formats and fail-fast validation."""

from __future__ import annotations

import pytest

from canopygrid import Store
from canopygrid.plans.height_rasters import point_cloud_to_height_raster
from canopygrid.plans.mosaics import read_mosaic
from canopygrid.schemas import TABLE_SCHEMAS, SchemaError
from canopygrid.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.tables import header, write_tables

POINTS = [(1, 0.5, 2.25, None, 2), (2, -1.0, 3.0, 4.5, None)]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, TABLE_SCHEMAS["lidar_points"]).coalesce(1)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_read_table_resolves_columns_by_name(spark, points, tmp_path, file_format):
    path = tmp_path / f"points.{file_format}"
    reordered_df = points.selectExpr("'spare' AS note", *reversed(points.columns))
    reordered_df.write.save(str(path), file_format, header=True)
    assert (
        collect_sorted_rows(read_table(spark, {"lidar_points": path}, "lidar_points"))
        == POINTS
    )


def test_read_table_accepts_dataframe_or_output_directory(spark, points, tmp_path):
    Store(spark, tmp_path).publish(lidar_points=points)
    for source in (
        {"lidar_points": points},
        tmp_path,
        {"lidar_points": tmp_path / "lidar_points"},
    ):
        assert collect_sorted_rows(read_table(spark, source, "lidar_points")) == POINTS


def test_schema_mismatch_fails_before_writing_output(spark, points, tmp_path):
    invalid_df = points.selectExpr("tile_id", "string(x) AS x", "y", "classification")
    invalid_df.write.parquet(str(tmp_path / "lidar_points.parquet"))
    with pytest.raises(SchemaError, match="x is string, not double; z is missing"):
        point_cloud_to_height_raster(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_mosaic_fails_on_misaligned_height_raster(spark, tmp_path):
    rasters = [header(9, 1, 0.1, 0, 1, 1)]
    source = write_tables(
        tmp_path, height_rasters=rasters, height_pixels=[(9, 0, 0, 5)]
    )
    with pytest.raises(
        Exception, match="height raster 9 is not on the half-metre grid"
    ):
        read_mosaic(spark, source).collect()
