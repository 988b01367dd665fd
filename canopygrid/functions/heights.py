"""Vegetation height calculation and single-byte encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, sqrt, when

from canopygrid.functions.numeric import ColumnOrName, as_column, clamp

# Byte encoding: 0 is nodata, and codes 1 to 255 represent (code - 1)^2 / 2550 metres.
NODATA = 0
MAX_HEIGHT_CODE = 255
HEIGHT_CODE_SCALE = 2550

# Minimum height for vegetation to be classified as tall.
TALL_THRESHOLD_METRES = 2.0


def snap_to_cell(coordinate: ColumnOrName) -> Column:
    """Snap a finite coordinate to its one-metre grid cell, rounding half to even."""
    return rint(coordinate).cast("bigint")


def vegetation_height(top: ColumnOrName, ground: ColumnOrName) -> Column:
    """Return top minus ground: 0 with no vegetation, otherwise null with no ground return."""
    top = as_column(top)
    return when(top.isNull(), 0.0).otherwise(top - as_column(ground))


def encode_height(height_m: ColumnOrName) -> Column:
    """Encode a height as a byte. Square-root scaling gives low vegetation the most precision.

    The sign is discarded, and heights from about 25.2 m up saturate at the maximum code.
    """
    quantised = rint(sqrt(F.abs(as_column(height_m) * HEIGHT_CODE_SCALE)))
    return clamp(quantised, 0, MAX_HEIGHT_CODE - 1).cast("int") + 1


def decode_height(code: ColumnOrName) -> Column:
    """Decode a height code to metres. Returns null for nodata."""
    code = as_column(code)
    return when(code != NODATA, (code - 1) * (code - 1) / HEIGHT_CODE_SCALE)
