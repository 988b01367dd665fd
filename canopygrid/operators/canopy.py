"""Vegetation structure metrics from the above-ground heights of individual lidar returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from canopygrid.functions.heights import TALL_THRESHOLD_METRES
from canopygrid.functions.numeric import floor_div, is_finite
from canopygrid.operators.cells import (
    GROUND_CLASS,
    TILE_CELL_KEYS,
    VEGETATION_CLASS,
    elevation_of,
    snap_points_to_cells,
)
from canopygrid.operators.ranks import value_at, with_ranks


def canopy_structure(points: DataFrame, cells_per_side: int) -> DataFrame:
    """Compute vegetation return counts and exact height percentiles for each grid square.

    ``lift`` is a return's height above its cell's ground. Returns are pre-aggregated to a count per
    cell and elevation, with one row for all of a cell's ground returns. This bounds a square's rows
    by its cell count times the distinct elevations, regardless of point density. One further
    shuffle serves both windows and the final aggregation.
    """
    square_keys = ["tile_id", "square_x", "square_y"]
    elevation_counts = (
        snap_points_to_cells(points.filter(is_finite("z")))
        .withColumn("z_veg", elevation_of(VEGETATION_CLASS))
        .groupBy(*TILE_CELL_KEYS, "z_veg")
        .agg(
            count("*").alias("n_echoes"),
            F.min(elevation_of(GROUND_CLASS)).alias("z_ground"),
        )
        .withColumn("square_x", floor_div("cx", cells_per_side))
        .withColumn("square_y", floor_div("cy", cells_per_side))
        .repartition(*square_keys)
    )
    ground = F.min("z_ground").over(Window.partitionBy(*square_keys, "cx", "cy"))
    heights = (
        elevation_counts.withColumn("lift", col("z_veg") - ground)
        .filter("z_veg IS NOT NULL")
        .withColumn("n_lifts", expr("IF(lift IS NULL, 0, n_echoes)"))
    )
    return (
        with_ranks(heights, square_keys, "lift", "n_lifts")
        .groupBy(*square_keys)
        .agg(
            expr("sum(n_echoes) AS n_points"),
            expr("sum(n_echoes - n_lifts) AS n_no_ground"),
            expr(f"sum(IF(lift >= {TALL_THRESHOLD_METRES}D, n_echoes, 0)) AS n_tall"),
            value_at("lift", expr("n_total * 50 DIV 100")).alias("p50_lift"),
            value_at("lift", expr("n_total * 95 DIV 100")).alias("p95_lift"),
            F.max("lift").alias("max_lift"),
        )
    )
