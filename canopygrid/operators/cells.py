"""Aggregate lidar points into a one-metre grid of ground elevation, vegetation top and height."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from canopygrid.functions.heights import snap_to_cell, vegetation_height
from canopygrid.functions.numeric import finite_or_null, is_finite
from canopygrid.joins import join_dimension

# Point classes used for gridding; buildings, water and noise are excluded.
VEGETATION_CLASS = 1
GROUND_CLASS = 2

TILE_KEYS = ("tile_id",)
SITE_SURVEY_KEYS = ("site_id", "survey")
TILE_CELL_KEYS = ("tile_id", "cx", "cy")


def has_position() -> Column:
    """Return whether ``x`` and ``y`` are finite. The result is never null."""
    return coalesce(is_finite("x") & is_finite("y"), lit(False))


def is_ground_or_vegetation() -> Column:
    """Return whether a point is classified as ground or vegetation."""
    return col("classification").isin(VEGETATION_CLASS, GROUND_CLASS)


def elevation_of(classification: int) -> Column:
    """Return ``z`` if it is finite and the point has the given class, otherwise null."""
    return when(col("classification") == classification, finite_or_null("z"))


def clean_points(points: DataFrame) -> DataFrame:
    """Drop points without a valid position and replace NaN or infinite ``z`` with null."""
    return points.filter(has_position()).withColumn("z", finite_or_null("z"))


def snap_points_to_cells(points: DataFrame) -> DataFrame:
    """Keep ground and vegetation points with a valid position and add their ``cx`` and ``cy``."""
    valid_points = points.filter(is_ground_or_vegetation() & has_position())
    return valid_points.withColumns({"cx": snap_to_cell("x"), "cy": snap_to_cell("y")})


def cell_grid(
    points: DataFrame, *extra_aggs: Column, keys: Sequence[str] = TILE_KEYS
) -> DataFrame:
    """Compute ``z_veg``, ``z_ground``, ``height`` and any extra aggregates per tile and cell.

    Both classes share one aggregation, so points are scanned once and partially aggregated before
    the only shuffle, which is keyed by cell rather than by tile. ``keys`` identify each grid.
    """
    elevations = {
        "z_veg": elevation_of(VEGETATION_CLASS),
        "z_ground": elevation_of(GROUND_CLASS),
    }
    return merge_cells(
        snap_points_to_cells(points).withColumns(elevations), keys, *extra_aggs
    )


def merge_cells(
    cells: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge rows for the same cell, using the maximum vegetation and minimum ground elevation."""
    top, ground = F.max("z_veg"), F.min("z_ground")
    return cells.groupBy(*keys, "cx", "cy").agg(
        top.alias("z_veg"),
        ground.alias("z_ground"),
        vegetation_height(top, ground).alias("height"),
        *extra_aggs,
    )


def with_survey(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add the ``site_id`` and ``survey`` of each row's tile, dropping tiles not in ``files``."""
    return join_dimension(df, files.select("tile_id", *SITE_SURVEY_KEYS), "tile_id")


def cell_grid_for_files(points: DataFrame, files: DataFrame) -> DataFrame:
    """Build the ``cell_grid`` for only the tiles listed in ``files``."""
    # Spark pushes a broadcast semi-join down to the points; a larger join shuffles only the cells.
    return join_dimension(
        cell_grid(points), files.select("tile_id"), TILE_KEYS, "left_semi"
    )


def survey_grid(points: DataFrame, files: DataFrame) -> DataFrame:
    """Merge tiles into one grid per site and survey; ``n_tiles`` counts a cell's source tiles."""
    cells = with_survey(cell_grid_for_files(points, files), files)
    return merge_cells(cells, SITE_SURVEY_KEYS, count("*").alias("n_tiles"))


def tile_extents(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``min_cx``, ``max_cx``, ``min_cy``, ``max_cy`` and any extra aggregates per tile."""
    return cells.groupBy("tile_id").agg(
        F.min("cx").alias("min_cx"),
        F.max("cx").alias("max_cx"),
        F.min("cy").alias("min_cy"),
        F.max("cy").alias("max_cy"),
        *extra_aggs,
    )
