"""Gap-filling and neighbourhood analysis jobs for cell grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from canopygrid.functions.arrays import median, percentile, sorted_values
from canopygrid.operators.cells import (
    SITE_SURVEY_KEYS,
    TILE_KEYS,
    TILE_CELL_KEYS,
    cell_grid,
    survey_grid,
)
from canopygrid.operators.fill import (
    GRID_TABLE,
    MANY_ROUNDS,
    fill_from_adjacent,
    fill_from_scan_order,
)
from canopygrid.operators.growth import propagate_ground
from canopygrid.operators.neighbours import with_adjacent_heights, with_axis_neighbours
from canopygrid.operators.regions import find_gaps
from canopygrid.operators.scan_order import NEIGHBOURS, with_scan_neighbours
from canopygrid.scratch import materialise
from canopygrid.sources.tables import Source, get_fingerprints, read_table, read_tables
from canopygrid.store import Output, Store


def _read_tile_heights(spark: SparkSession, source: Source) -> DataFrame:
    return cell_grid(read_table(spark, source, "lidar_points")).select(
        *TILE_CELL_KEYS, "height"
    )


def neighbour_fill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rounds_per_commit: int = 1,
) -> DataFrame:
    """Fill null heights with the median of the eight adjacent cells, iterating to convergence.

    ``fill_round`` indicates how far a cell is from the edge of its gap. By default, checkpoints
    ``filled_grid`` and the remaining null count after every round. An interrupted run resumes from
    the last checkpoint.
    """
    store = Store(spark, output).resuming(
        get_fingerprints(spark, source, "lidar_points"), GRID_TABLE
    )
    heights = _read_tile_heights(spark, source)
    return fill_from_adjacent(
        heights, TILE_KEYS, store, rounds_per_commit=rounds_per_commit
    )


def scan_order_fill(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Fill null heights from the eight scan-order neighbours, iterating to convergence.

    Scan order skips over missing cells, so it can also fill isolated cells. Rounds are
    checkpointed as in ``neighbour_fill``.
    """
    fingerprints = [*get_fingerprints(spark, source, "lidar_points"), "scan order"]
    store = Store(spark, output).resuming(fingerprints, GRID_TABLE)
    return fill_from_scan_order(_read_tile_heights(spark, source), store)


def seamless_site_fill(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rounds_per_commit: int = MANY_ROUNDS,
) -> DataFrame:
    """Build and fill one height grid per site and survey to avoid seams at tile boundaries."""
    table_names = ("lidar_points", "lidar_files")
    cells = survey_grid(*read_tables(spark, source, *table_names)).drop(
        "z_veg", "z_ground"
    )
    store = Store(spark, output).resuming(
        get_fingerprints(spark, source, *table_names), GRID_TABLE
    )
    filled = fill_from_adjacent(
        cells, SITE_SURVEY_KEYS, store, rounds_per_commit=rounds_per_commit
    )
    return filled.selectExpr(
        *SITE_SURVEY_KEYS,
        "cx",
        "cy",
        "height",
        "(fill_round > 0) IS TRUE AS was_filled",
        "n_tiles",
    )


def terrain_fill(
    spark: SparkSession, source: Source, *, distance: int = 5
) -> DataFrame:
    """Build a terrain model per tile, filling gaps from ground up to ``distance`` cells away."""
    cells = cell_grid(read_table(spark, source, "lidar_points")).select(
        *TILE_CELL_KEYS, "z_ground"
    )
    return propagate_ground(materialise(cells), distance)


def gap_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tile's connected null-height regions with their size and a ``fillable`` flag."""
    return find_gaps(_read_tile_heights(spark, source)).withColumn(
        "fillable", col("n_border") > 0
    )


def scan_order_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cell's eight scan-order neighbours and the median used by ``scan_order_fill``."""
    with_neighbours = with_scan_neighbours(
        _read_tile_heights(spark, source), ["height"]
    )
    renamed = with_neighbours.selectExpr(
        *TILE_CELL_KEYS, "height", *(f"height_{n} AS {n}" for n in NEIGHBOURS)
    )
    with_sorted_heights = renamed.withColumn("around", sorted_values(NEIGHBOURS))
    return with_sorted_heights.withColumn(
        "median_height", median("around", len(NEIGHBOURS))
    ).drop("around")


def axis_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find each cell's nearest occupied cell to the west, east, south and north, skipping gaps."""
    return with_axis_neighbours(_read_tile_heights(spark, source), TILE_KEYS)


def neighbourhood_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the quartiles of each cell's adjacent heights, for smoothing and spike detection."""
    return with_adjacent_heights(_read_tile_heights(spark, source), TILE_KEYS).select(
        *TILE_CELL_KEYS,
        "height",
        size("around").alias("n_neighbours"),
        *(
            percentile("around", percent / 100).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ),
    )
