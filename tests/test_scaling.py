"""Tests for the query plan properties needed to handle large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from canopygrid import Store
from canopygrid.functions.bands import ndvi_byte
from canopygrid.joins import join_dimension, join_spatial_index
from canopygrid.operators.cells import cell_grid, cell_grid_for_files, with_survey
from canopygrid.operators.scenes import SCENE_PIXEL_KEY, build_six_band_pixels
from canopygrid.plans import (
    cropping,
    gap_filling,
    mosaics,
    vegetation,
)
from canopygrid.sources.tables import read_table, read_tables
from tests.compare import collect_sorted_rows
from tests.tables import BASE_TIMESTAMP, header, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def wide_spark(spark):
    """Return a session with 32 uncoalesced shuffle partitions and a 10 kB broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    return session


def compute_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_cell_grid_uses_one_pruned_scan_and_one_shuffle(spark, sample, plan_of):
    grid_df = cell_grid(read_table(spark, sample, "lidar_points"))
    plan = plan_of(grid_df)
    formatted_plan = plan_of(grid_df, "formatted")
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_max" in plan
    assert "PushedFilters: [In(classification, [1,2])]" in formatted_plan
    assert "intensity" not in formatted_plan


def test_small_tile_selection_is_applied_before_shuffle(spark, sample, plan_of):
    points_df, files_df = read_tables(spark, sample, "lidar_points", "lidar_files")
    plan = plan_of(
        with_survey(
            cell_grid_for_files(points_df, files_df.filter("survey > 2015")), files_df
        )
    )
    assert plan.index("partial_max") < plan.index("LeftSemi")


def test_enrichment_avoids_python_udfs_and_shuffles_scene_pixels_twice(
    spark, sample, plan_of
):
    scenes_df, pixels_df = read_tables(spark, sample, "scenes", "scene_pixels")
    stacked_df = build_six_band_pixels(
        scenes_df, pixels_df, mosaics.read_mosaic(spark, sample), ndvi_byte()
    )
    plan = plan_of(Store(spark).gather(stacked_df, SCENE_PIXEL_KEY))
    plan_above_pixel_scan = plan[: plan.index("FileScan")]
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan_above_pixel_scan.count("Exchange") == 2
    # Rejected scenes and duplicates are dropped before the first shuffle.
    assert re.search(
        "partial_collect_set.*BroadcastHashJoin", plan_above_pixel_scan, re.DOTALL
    )


@pytest.mark.parametrize(
    "job",
    [
        cropping.crop_windows,
        gap_filling.scan_order_neighbours,
        gap_filling.neighbourhood_percentiles,
        mosaics.mosaic_overviews,
    ],
)
def test_plans_avoid_single_partition_and_cross_joins(
    spark, shuffling_spark, sample, plan_of, job
):
    small_table_plan, large_table_plan = (
        plan_of(job(session, sample)) for session in (spark, shuffling_spark)
    )
    for plan_node in ("SinglePartition", "CartesianProduct", "NestedLoopJoin"):
        assert plan_node not in small_table_plan + large_table_plan
    assert "Broadcast" not in large_table_plan


def test_skewed_join_key_is_spread_across_partitions(wide_spark):
    skewed_df = wide_spark.range(0, 48_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_dimension(
        skewed_df,
        wide_spark.range(48_000).selectExpr("id AS key", "-id AS fact"),
        "key",
    )
    assert joined_df.filter("fact = -key").count() == 48_000
    assert compute_max_partition_fraction(joined_df) < 0.12


@pytest.mark.parametrize(("entries", "is_broadcast"), [(10, True), (50_000, False)])
def test_spatial_index_broadcast_depends_on_actual_size(
    wide_spark, plan_of, entries, is_broadcast
):
    index_df = wide_spark.range(1).selectExpr(
        f"explode(array_repeat(id, {entries})) AS id"
    )
    plan = plan_of(join_spatial_index(wide_spark.range(100_000), index_df, ["id"]))
    assert ("Broadcast" in plan) == is_broadcast


def test_large_raster_is_spread_across_output_partitions(wide_spark):
    pixels_df = wide_spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS scene_id",
        "id DIV 100 AS pix_row",
        "id % 100 AS pix_col",
    )
    assert (
        compute_max_partition_fraction(
            Store(wide_spark).gather(pixels_df, pixels_df.columns)
        )
        < 0.2
    )


def test_duplicate_points_are_spread_across_partitions(wide_spark, tmp_path):
    source = write_tables(
        tmp_path,
        lidar_points=[(1, 0.25, -0.25, 3.0, 1)] * 85_001 + [(1, 9.0, 9.0, 3.0, 1)],
        lidar_files=[(1, 1, 2020, "a.LAZ", BASE_TIMESTAMP)],
        scenes=[header(scene_id, 1, 0, 0, 1, 1, 4, 16) for scene_id in (4, 5)],
        scene_pixels=[(scene_id, 0, 0, scene_id, 2, 3, 4) for scene_id in (4, 5)],
    )
    coloured_df = vegetation.colourise_points(wide_spark, source)
    assert collect_sorted_rows(coloured_df.groupBy("b1").count()) == [
        (None, 1),
        (4, 85_001),
    ]
    assert compute_max_partition_fraction(coloured_df) < 0.4
