"""Numeric column helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, shiftleft, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``. Raises ``TypeError`` for other types."""
    if not isinstance(value, ColumnOrName):
        raise TypeError(f"expected a Column or a column name, not {value!r}")
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark sorts NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def floor_div(value: ColumnOrName, divisor: float | Column) -> Column:
    """Divide and round towards negative infinity, so negative values are binned correctly."""
    return floor(as_column(value) / divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [``low``, ``high``], preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def pair_key(major: ColumnOrName, minor: ColumnOrName) -> Column:
    """Pack two 32-bit integers into a bigint key that preserves (major, minor) sort order."""
    return shiftleft(as_column(major).cast("bigint"), 32) + as_column(minor)
