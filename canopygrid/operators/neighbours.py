"""Neighbour lookups for grid cells: the eight adjacent cells, or the nearest along each axis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from canopygrid.functions.arrays import sorted_values
from canopygrid.operators.blocks import (
    BLOCK_KEYS,
    BLOCK_SIZE,
    assign_to_blocks,
    is_in_block_core,
)

# Positions in a 3 x 3 neighbourhood are indexed 0 to 8 in row-major order.
_CENTRE_INDEX = 4
_NEIGHBOUR_INDEXES = (0, 1, 2, 3, 5, 6, 7, 8)


def with_adjacent_heights(
    cells: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``around``: the sorted non-null heights of each cell's eight adjacent cells.

    Cells are shuffled once, by block; the ninefold fan-out to their neighbours happens after
    that, within each partition. ``extra_aggs`` are computed over a cell and its neighbours.
    """
    value_columns = [name for name in cells.columns if name not in (*keys, "cx", "cy")]
    exploded = (
        assign_to_blocks(cells, 1, block_size)
        .repartition(*keys, *BLOCK_KEYS)
        .selectExpr(
            "*",
            f"explode(IF(height IS NULL, array({_CENTRE_INDEX}), sequence(0, 8))) AS place",
        )
        .withColumns(
            {"cx": expr("cx + place % 3 - 1"), "cy": expr("cy + place DIV 3 - 1")}
        )
        .filter(is_in_block_core(block_size))
    )
    centre_values = [
        expr(f"max(IF(place = {_CENTRE_INDEX}, {name}, NULL)) AS {name}")
        for name in value_columns
    ]
    heights = [
        expr(f"max(IF(place = {index}, height, NULL))") for index in _NEIGHBOUR_INDEXES
    ]
    return (
        exploded.groupBy(*keys, *BLOCK_KEYS, "cx", "cy")
        .agg(
            *centre_values,
            sorted_values(heights).alias("around"),
            *extra_aggs,
            expr(f"bool_or(place = {_CENTRE_INDEX}) AS occupied"),
        )
        .filter("occupied")
        .drop("occupied", *BLOCK_KEYS)
    )


def with_axis_neighbours(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the distance to, and height of, the next occupied cell in each compass direction.

    Each window partition holds a single row or column of one grid.
    """
    columns = {}
    for order_axis, partition_axis, directions in (
        ("cx", "cy", ("west", "east")),
        ("cy", "cx", ("south", "north")),
    ):
        window = Window.partitionBy(*keys, partition_axis).orderBy(order_axis)
        for direction, offset_fn in zip(directions, (lag, lead)):
            columns[f"{direction}_gap"] = F.abs(
                offset_fn(order_axis).over(window) - col(order_axis)
            )
            columns[f"{direction}_height"] = offset_fn("height").over(window)
    return cells.withColumns(columns)
