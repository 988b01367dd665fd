"""Terrain slope and aspect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, when

from canopygrid.operators.blocks import BLOCK_KEYS, assign_to_blocks, is_in_block_core


def compute_slope_and_aspect(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cell's minimum ``z_ground``, ``slope_deg`` and downslope ``aspect_deg``.

    Gradients are central differences, one-sided at the edge of the data, and null without a
    neighbour on that axis. Aspect is measured clockwise from north and is null on flat ground.
    Cells are shuffled once, by block, and may contain duplicates, e.g. where tiles overlap.
    """
    partition_cols = (*keys, *BLOCK_KEYS)
    min_elevations = (
        assign_to_blocks(cells, 1)
        .repartition(*partition_cols)
        .groupBy(*partition_cols, "cx", "cy")
        .agg(F.min("z_ground").alias("z_ground"))
    )
    dz_dx = _gradient(partition_cols, "cx", "cy")
    dz_dy = _gradient(partition_cols, "cy", "cx")
    gradients = min_elevations.withColumns({"east": dz_dx, "north": dz_dy})
    return gradients.filter(is_in_block_core()).selectExpr(
        *keys,
        *("cx", "cy", "z_ground"),
        "degrees(atan(hypot(east, north))) AS slope_deg",
        "IF(east = 0 AND north = 0, NULL, (degrees(atan2(east, north)) + 180) % 360) AS aspect_deg",
    )


def _gradient(partition_cols: Sequence[str], axis: str, cross_axis: str) -> Column:
    window = Window.partitionBy(*partition_cols, cross_axis).orderBy(axis)
    z = col("z_ground")
    z_prev, z_next = (
        when(
            F.abs(window_fn(axis).over(window) - col(axis)) == 1,
            window_fn(z).over(window),
        )
        for window_fn in (lag, lead)
    )
    return coalesce((z_next - z_prev) / 2, z_next - z, z - z_prev)
