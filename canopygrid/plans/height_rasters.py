"""The main job for converting point clouds to vegetation height rasters, and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from canopygrid.functions.heights import encode_height
from canopygrid.functions.paths import POINT_FILE_GLOB, name_matches, output_path
from canopygrid.joins import join_dimension
from canopygrid.layouts import ClusteredTable
from canopygrid.operators.cells import (
    TILE_KEYS,
    TILE_CELL_KEYS,
    cell_grid,
    cell_grid_for_files,
)
from canopygrid.operators.fill import MANY_ROUNDS, fill_from_adjacent
from canopygrid.operators.frames import PIXELS_PER_METRE, frame_headers
from canopygrid.operators.rasterise import (
    build_scan_lines,
    get_tile_extents,
    build_tile_pixels,
    fill_null_heights_with_zero,
)
from canopygrid.schemas import HEIGHT_BANDS
from canopygrid.scratch import materialise
from canopygrid.sinks.rasters import PIXEL_KEY, Rasters, publish_rasters
from canopygrid.sinks.vector import publish_vector
from canopygrid.sources.tables import Source, get_fingerprints, read_table, read_tables
from canopygrid.store import Output, Store


def point_cloud_to_cell_grid(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build and store the one-metre grid of ground elevation, canopy elevation and height.

    Writes ``cells``. Reuses a complete stored grid if it was built from the same points.
    """
    points = read_table(spark, source, "lidar_points")
    store = Store(spark, output).resuming(
        get_fingerprints(spark, source, "lidar_points"), "cells"
    )
    return store.stage(
        "cells", lambda: ClusteredTable(cell_grid(points), TILE_CELL_KEYS)
    )


def point_cloud_to_height_raster(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    fill: bool = False,
    rounds_per_commit: int = 1,
) -> DataFrame:
    """Convert each tile's points to an 8-bit vegetation height raster at half-metre resolution.

    Cells without a ground return get height 0, or are filled from adjacent cells if ``fill`` is
    set. Writes ``pixels`` (excluding nodata) and ``headers``. The cell grid is saved under
    ``checkpoint`` so that an interrupted run can resume.
    """
    grid = cell_grid(read_table(spark, source, "lidar_points"))
    store = Store(spark, output)
    checkpoint = store.checkpoint(get_fingerprints(spark, source, "lidar_points"))
    if fill:
        heights = grid.select(*TILE_CELL_KEYS, "height")
        cells = fill_from_adjacent(
            heights, TILE_KEYS, checkpoint, rounds_per_commit=rounds_per_commit
        )
    else:
        cells = fill_null_heights_with_zero(checkpoint.stage("cells", lambda: grid))

    extents = materialise(get_tile_extents(cells))
    pixels = _repartition_and_rasterise(cells, extents, store)
    rasters = Rasters(TILE_KEYS, HEIGHT_BANDS, frame_headers(extents), pixels)
    return publish_rasters(store, rasters, gathered=True)


def _repartition_and_rasterise(
    cells: DataFrame, extents: DataFrame, store: Store
) -> DataFrame:
    """Repartition cells by tile before rasterising, to avoid shuffling and sorting pixels."""
    origins = extents.select(*TILE_KEYS, "row_from", "col_from")
    cells_with_origins = join_dimension(
        cells.select(*TILE_CELL_KEYS, "height"), origins, TILE_KEYS
    )
    return build_tile_pixels(store.gather(cells_with_origins, (*TILE_KEYS, "cy", "cx")))


def point_cloud_to_filled_raster(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    rounds_per_commit: int = 1,
) -> DataFrame:
    """Build height rasters, filling null heights with the median of the adjacent cells.

    Cells that cannot be filled become nodata.
    """
    return point_cloud_to_height_raster(
        spark, source, output, fill=True, rounds_per_commit=rounds_per_commit
    )


def convert_survey_folder(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    pattern: str = POINT_FILE_GLOB,
    fill: bool = False,
    batches: int = 1,
) -> DataFrame:
    """Convert each point file matching ``pattern`` to a grid and a raster, and return a manifest.

    Incrementally updates ``cells``, ``pixels`` and ``headers``, skipping files already converted.
    A file is reprocessed if its header, its point count or ``fill`` has changed. ``batches`` sets
    the number of separately committed batches: more batches lose less work on interruption, but
    each one scans the points. See ``point_cloud_to_height_raster`` for ``fill``.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    points, files = read_tables(spark, source, "lidar_points", "lidar_files")
    selected = materialise(
        files.filter(name_matches(pattern))
        .join(
            points.groupBy("tile_id").agg(count("*").alias("n_points")),
            "tile_id",
            "left",
        )
        .withColumns(
            {
                "grid_path": output_path("cell_grid"),
                "raster_path": output_path("height_raster"),
                "filled": lit(fill),
            }
        )
    )
    store = Store(spark, output)
    for batch in range(batches):
        pending = selected.filter(pmod(F.hash("tile_id"), lit(batches)) == batch)
        if "headers" in store:
            pending = materialise(
                pending.subtract(store.read("headers").select(*pending.columns))
            )
            if pending.isEmpty():
                continue
            outdated = pending.join(store.read("headers"), "tile_id", "left_semi")
            for table_name in ("cells", "pixels", "headers"):
                store.drop_ids(table_name, outdated)
        _convert_files(points, pending, store, fill)

    headers = store.read("headers").join(selected, "tile_id", "left_semi")
    return headers.selectExpr(
        "tile_id",
        "grid_path",
        "raster_path",
        "CAST(affine.c AS BIGINT) AS origin_x",
        "CAST(affine.f AS BIGINT) AS origin_y",
        "width_px",
        "height_px",
        "n_pixels",
        "code_sum",
    )


def _convert_files(
    points: DataFrame, files: DataFrame, store: Store, fill: bool
) -> None:
    grid = materialise(cell_grid_for_files(points, files))
    heights = grid.select(*TILE_CELL_KEYS, "height")
    if fill:
        cells = fill_from_adjacent(
            heights, TILE_KEYS, Store(store.spark), rounds_per_commit=MANY_ROUNDS
        )
    else:
        cells = fill_null_heights_with_zero(heights)
    pixels_per_cell = PIXELS_PER_METRE**2
    extents = materialise(
        get_tile_extents(
            cells,
            (count("height") * pixels_per_cell).alias("n_pixels"),
            (F.sum(encode_height("height")) * pixels_per_cell).alias("code_sum"),
        )
    )
    pixels = _repartition_and_rasterise(cells, extents, store)
    headers = files.join(frame_headers(extents), "tile_id", "left")
    store.put_all(
        cells=ClusteredTable(grid, TILE_CELL_KEYS, replacing=()),
        pixels=ClusteredTable(
            pixels, (*TILE_KEYS, *PIXEL_KEY), replacing=(), gathered=True
        ),
        headers=ClusteredTable(
            headers.fillna(0, ["n_pixels", "code_sum"]), TILE_KEYS, replacing=()
        ),
    )
    store.commit(raster_keys=TILE_KEYS, bands=HEIGHT_BANDS)


def dense_height_raster(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tile's height raster as dense scan lines padded with nodata, for array tools."""
    cells = cell_grid(read_table(spark, source, "lidar_points")).select(
        *TILE_CELL_KEYS, "height"
    )
    return build_scan_lines(materialise(fill_null_heights_with_zero(cells)))


def cells_to_vector(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the height grid for GIS use, with each cell's raster footprint as a polygon.

    Writes ``squares`` as CSV with WKT geometries.
    """
    corners = [
        ("cx", "cy"),
        ("cx", "cy - 1"),
        ("cx + 1", "cy - 1"),
        ("cx + 1", "cy"),
        ("cx", "cy"),
    ]
    ring = ", ".join(f"concat({x}, ' ', {y})" for x, y in corners)
    cell_polygons = cell_grid(read_table(spark, source, "lidar_points")).selectExpr(
        *TILE_CELL_KEYS,
        "height",
        f"concat('POLYGON((', concat_ws(',', {ring}), '))') AS wkt",
    )
    return publish_vector(Store(spark, output), "squares", cell_polygons)
