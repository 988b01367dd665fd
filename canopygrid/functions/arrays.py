"""Row-wise order statistics and sparse-to-dense array conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    ceil,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from canopygrid.functions.numeric import ColumnOrName, as_column


def sorted_values(columns: Sequence[ColumnOrName]) -> Column:
    """Return the non-null values of the columns as an array in ascending order."""
    return sort_array(array_compact(array(*map(as_column, columns))))


def percentile(
    sorted_array: ColumnOrName, quantile: float, slots: int | None = None
) -> Column:
    """Return the linearly interpolated value at index (n - 1) * quantile of an ascending array.

    n defaults to the array's size. Pass ``slots`` as n to include missing values: they sort last,
    and the result is null if it depends on one of them.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"share must lie from 0 to 1, not {quantile}")
    values = as_column(sorted_array)
    rank = ((size(values) if slots is None else lit(slots)) - 1) * float(quantile)
    lower = get(values, floor(rank).cast("int"))
    upper = get(values, ceil(rank).cast("int"))
    weight = rank % 1
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def median(sorted_array: ColumnOrName, slots: int | None = None) -> Column:
    """Return the middle value of a sorted array, or the mean of the middle two; see ``percentile``."""
    return percentile(sorted_array, 0.5, slots)


def densify(entries: ColumnOrName, length: Column, repeat: int = 1) -> Column:
    """Convert sorted ``struct<place, value>`` entries to a zero-filled dense array in linear time.

    Each of the ``length`` elements is repeated ``repeat`` times.
    """
    entries = as_column(entries)

    def pad_zeros(position: Column, entry_idx: Column) -> Column:
        previous = coalesce(get(entries, entry_idx - 1)["place"], lit(-1))
        return array_repeat(lit(0), ((position - previous - 1) * repeat).cast("int"))

    def expand_entry(entry: Column, entry_idx: Column) -> Column:
        values = array_repeat(entry["value"], repeat)
        return concat(pad_zeros(entry["place"], entry_idx), values)

    return concat(
        flatten(transform(entries, expand_entry)), pad_zeros(length, size(entries))
    )
