"""Affine transforms between pixel coordinates and world coordinates.

The expressions read each row's raster header columns ``affine``, ``width_px`` and ``height_px``.
A fractional (row, column) maps to x = c + a*column + b*row and y = f + d*column + e*row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, struct

from canopygrid.functions.numeric import ColumnOrName, as_column

Number = Column | float


def _coefficients() -> list[Column]:
    return [col(f"affine.{name}") for name in "abcdef"]


def north_up_affine(
    west: Number, north: Number, x_res: Number, y_res: Number
) -> Column:
    """Build the transform of a north-up raster. ``y_res`` is negative, as rows run southward."""
    coeffs = dict(a=x_res, b=0, c=west, d=0, e=y_res, f=north)
    return struct(
        *(lit(value).cast("double").alias(name) for name, value in coeffs.items())
    )


def is_rotated() -> Column:
    """Check whether the transform has rotation or shear terms."""
    return expr("affine.b != 0 OR affine.d != 0")


def determinant() -> Column:
    """Return the transform's determinant, which is the signed area of one pixel."""
    return expr("affine.a * affine.e - affine.b * affine.d")


def pixel_to_world(row: Number, column: Number) -> tuple[Column, Column]:
    """Convert a fractional row and column to world coordinates (x, y)."""
    a, b, c, d, e, f = _coefficients()
    return c + a * column + b * row, f + d * column + e * row


def world_to_pixel(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    """Convert world coordinates to a fractional (row, column)."""
    a, b, c, d, e, f = _coefficients()
    dx = as_column(x) - c
    dy = as_column(y) - f
    det = determinant()
    return (a * dy - d * dx) / det, (e * dx - b * dy) / det


def pixel_centre() -> dict[str, Column]:
    """Return the ``x`` and ``y`` of the centre of pixel (``pix_row``, ``pix_col``)."""
    x, y = pixel_to_world(col("pix_row") + 0.5, col("pix_col") + 0.5)
    return {"x": x, "y": y}


def containing_pixel(x: ColumnOrName, y: ColumnOrName) -> dict[str, Column]:
    """Return a point's ``pix_row`` and ``pix_col``. North and west pixel edges are inclusive."""
    row, column = world_to_pixel(x, y)
    return {
        "pix_row": floor(row).try_cast("int"),
        "pix_col": floor(column).try_cast("int"),
    }


def window_affine(row_offset: ColumnOrName, col_offset: ColumnOrName) -> Column:
    """Return the transform of a window at the given row and column offset."""
    x, y = pixel_to_world(as_column(row_offset), as_column(col_offset))
    return col("affine").withField("c", x).withField("f", y)


def footprint() -> dict[str, Column]:
    """Return the bounding box of the whole raster; see ``bounds``."""
    return bounds((0, col("height_px")), (0, col("width_px")))


def bounds(
    row_range: tuple[Number, Number], col_range: tuple[Number, Number]
) -> dict[str, Column]:
    """Return a window's bounding box as ``west``, ``south``, ``east`` and ``north``."""
    xs, ys = zip(
        *(pixel_to_world(row, column) for row in row_range for column in col_range)
    )
    return {
        "west": least(*xs),
        "south": least(*ys),
        "east": greatest(*xs),
        "north": greatest(*ys),
    }


def bbox_expansion_factor() -> Column:
    """Return the maximum factor by which a raster-aligned bounding box expands a map square.

    The factor is 1 for unrotated rasters and at most 2 for a pure rotation.
    """
    a, b, _, d, e, _ = _coefficients()
    shear = 2 * greatest(F.abs(a * b), F.abs(d * e))
    return (F.abs(a * e) + F.abs(b * d) + shear) / F.abs(determinant())
