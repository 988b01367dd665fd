"""The half-metre grid shared by all height rasters.

Pixels are indexed from the map origin: ``grid_col`` increases eastward and ``grid_row`` southward.
These indices reduce raster merges and lookups to ordinary aggregations and joins. A *frame* is a
raster's bounding box, from ``row_from`` and ``col_from`` (inclusive) to ``row_to`` and ``col_to``
(exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, raise_error, when

from canopygrid.functions import affine
from canopygrid.functions.heights import NODATA
from canopygrid.functions.numeric import floor_div
from canopygrid.joins import join_dimension
from canopygrid.schemas import GRID_SRID

PIXELS_PER_METRE = 2
PIXEL_SIZE = 1 / PIXELS_PER_METRE

GRID_PIXEL_KEYS = ("grid_row", "grid_col")
FRAME_COLUMNS = ("row_from", "row_to", "col_from", "col_to")


def grid_pixel() -> dict[str, Column]:
    """Return the ``grid_row`` and ``grid_col`` of the pixel containing (``x``, ``y``)."""
    return {
        "grid_row": floor_div("y", -PIXEL_SIZE),
        "grid_col": floor_div("x", PIXEL_SIZE),
    }


def grid_centre() -> dict[str, Column]:
    """Return the ``x`` and ``y`` of the centre of pixel (``grid_row``, ``grid_col``)."""
    return {
        "x": (col("grid_col") + 0.5) * PIXEL_SIZE,
        "y": (col("grid_row") + 0.5) * -PIXEL_SIZE,
    }


def frame_pixel() -> dict[str, Column]:
    """Return a grid pixel's ``pix_row`` and ``pix_col`` relative to the frame in the same row."""
    return {
        "pix_row": expr("CAST(grid_row - row_from AS INT)"),
        "pix_col": expr("CAST(grid_col - col_from AS INT)"),
    }


def with_frames(rasters: DataFrame, key: str = "raster_id") -> DataFrame:
    """Add frame columns to height raster headers. Fails the job if a raster isn't grid-aligned."""
    column = col("affine.c") / PIXEL_SIZE
    row = col("affine.f") / -PIXEL_SIZE
    is_aligned = (
        expr(
            f"srid = {GRID_SRID} AND affine.a = {PIXEL_SIZE}D AND affine.e = -affine.a"
        )
        & ~affine.is_rotated()
        & (column % 1 == 0)
        & (row % 1 == 0)
    )
    error_message = format_string(
        f"height raster %d is not on the half-metre grid of EPSG:{GRID_SRID}", key
    )
    row_from = (
        when(is_aligned, row).otherwise(raise_error(error_message)).cast("bigint")
    )
    col_from = column.cast("bigint")
    return rasters.withColumns(
        {
            "row_from": row_from,
            "row_to": row_from + col("height_px"),
            "col_from": col_from,
            "col_to": col_from + col("width_px"),
        }
    )


def bounding_frames(frames: DataFrame, *keys: str) -> DataFrame:
    """Compute the bounding box of each group of frames sharing ``keys``."""
    return frames.groupBy(*keys).agg(
        F.min("row_from").alias("row_from"),
        F.max("row_to").alias("row_to"),
        F.min("col_from").alias("col_from"),
        F.max("col_to").alias("col_to"),
    )


def with_frame_pixels(
    pixels: DataFrame, frames: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Add ``pix_row`` and ``pix_col`` relative to the north-west corner of the pixel's frame."""
    join_keys = [on] if isinstance(on, str) else list(on)
    joined = join_dimension(
        pixels, frames.select(*join_keys, "row_from", "col_from"), join_keys
    )
    return joined.withColumns(frame_pixel()).drop("row_from", "col_from")


def frame_headers(frames: DataFrame) -> DataFrame:
    """Convert frames to 8-bit height raster headers, preserving their other columns."""
    west = col("col_from") * PIXEL_SIZE
    north = -col("row_from") * PIXEL_SIZE
    header = {
        "width_px": expr("CAST(col_to - col_from AS INT)"),
        "height_px": expr("CAST(row_to - row_from AS INT)"),
        "srid": lit(GRID_SRID),
        "affine": affine.north_up_affine(west, north, PIXEL_SIZE, -PIXEL_SIZE),
    }
    return frames.withColumns(header | byte_band_header()).drop(*FRAME_COLUMNS)


def byte_band_header() -> dict[str, Column]:
    """Return the header columns describing a height raster's single 8-bit band."""
    return {"band_count": lit(1), "sample_bits": lit(8), "nodata": lit(NODATA)}
