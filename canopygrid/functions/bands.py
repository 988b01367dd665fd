"""Band math for satellite imagery."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    lit,
    pmod,
    rint,
    try_divide,
)

from canopygrid.functions.numeric import ColumnOrName, as_column, clamp

# Default red and near-infrared bands, and an epsilon to avoid division by zero on black pixels.
RED = "b3"
NEAR_INFRARED = "b4"
NDVI_EPSILON = 1e-10

BYTE_MAX = 255
# The sensor's bit depth is 11, even when files store 16-bit samples.
SENSOR_MAX = 2047


def ndvi(red: ColumnOrName = RED, nir: ColumnOrName = NEAR_INFRARED) -> Column:
    """Compute the normalised difference vegetation index in [-1, 1]. Black pixels give 0."""
    red, nir = as_column(red), as_column(nir)
    return (nir - red) / (nir + red + NDVI_EPSILON)


def ndvi_clamped_byte(ndvi_value: ColumnOrName) -> Column:
    """Scale NDVI to a byte, clamping negative values to 0."""
    return clamp(floor(as_column(ndvi_value) * BYTE_MAX), 0, BYTE_MAX).cast("int")


def ndvi_wrapped_byte(
    sample_bits: ColumnOrName,
    red: ColumnOrName = RED,
    nir: ColumnOrName = NEAR_INFRARED,
) -> Column:
    """Compute NDVI with unsigned arithmetic at the samples' bit depth, truncated to a byte.

    Negative values wrap around. Existing NDVI rasters use this encoding, so it keeps new ones
    comparable with them. Prefer ``ndvi`` for analysis.
    """
    red, nir = as_column(red), as_column(nir)
    modulus = call_function("shiftleft", lit(1).cast("bigint"), as_column(sample_bits))
    ratio = pmod(nir - red, modulus) / (pmod(nir + red, modulus) + NDVI_EPSILON)
    return (floor(ratio * BYTE_MAX) % (BYTE_MAX + 1)).cast("int")


def ndvi_byte(red: str = RED, nir: str = NEAR_INFRARED, wrap: bool = True) -> Column:
    """Compute NDVI as a wrapped or clamped byte. Wrapping requires the scene's ``sample_bits``."""
    if wrap:
        return ndvi_wrapped_byte("sample_bits", red, nir)
    return ndvi_clamped_byte(ndvi(red, nir))


def stretch(sample: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Linearly rescale [``low``, ``high``] to a byte. Returns null if the limits are equal."""
    low = as_column(low)
    normalised = try_divide(as_column(sample) - low, as_column(high) - low)
    return clamp(rint(normalised * BYTE_MAX), 0, BYTE_MAX).cast("int")


def is_valid_pixel() -> Column:
    """Check that a pixel has all four bands and isn't black, e.g. masked by an earlier crop."""
    return expr("b4 IS NOT NULL AND (b1 != 0 OR b2 != 0 OR b3 != 0 OR b4 != 0)")
