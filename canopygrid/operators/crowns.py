"""Segment individual tree crowns by hill climbing from each tall pixel to a local maximum.

Each block follows every path until it reaches a treetop or leaves the block, then aggregates
pixels by path endpoint. Only the boundary crossings need to be linked across blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by

from canopygrid.functions.heights import decode_height
from canopygrid.operators.blocks import BLOCK_KEYS, BLOCK_SIZE, assign_to_blocks
from canopygrid.operators.components import component_roots
from canopygrid.operators.frames import PIXEL_SIZE
from canopygrid.operators.regions import X_STRIDE, with_cell_coordinates
from canopygrid.scratch import materialise
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PARTIAL_CROWN_SCHEMA = "site_id bigint, end bigint, n_pixels bigint, metres double, top double, rim array<bigint>"


def find_crowns(
    tall_pixels: DataFrame, radius_m: float, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find a mosaic's treetops and group the pixels whose paths end at each one into a crown.

    Each pixel points to the highest pixel within ``radius_m``, breaking ties west, then south.
    Returns ``site_id``, the treetop's ``x``, ``y`` and ``top_height``, ``crown_area`` and
    ``mean_height``.
    """
    radius_px = radius_m / PIXEL_SIZE
    cells = tall_pixels.selectExpr(
        "site_id", "grid_col AS cx", "-1 - grid_row AS cy", "code"
    )
    partial_crowns = materialise(
        assign_to_blocks(
            cells.withColumn("metres", decode_height("code")),
            int(radius_px),
            block_size,
        )
        .groupBy("site_id", *BLOCK_KEYS)
        .applyInArrow(
            lambda pixels: _trace_partial_crowns(pixels, radius_px, block_size),
            _PARTIAL_CROWN_SCHEMA,
        )
    )
    exit_pixels = partial_crowns.filter("top IS NULL").selectExpr(
        "site_id", "end AS pixel"
    )
    boundary_edges = (
        partial_crowns.selectExpr("site_id", "explode(rim) AS pixel", "end")
        .join(exit_pixels, exit_pixels.columns, "left_semi")
        .selectExpr(
            "site_id", "greatest(pixel, end) AS node", "least(pixel, end) AS root"
        )
    )
    roots = component_roots(boundary_edges, "site_id").withColumnRenamed("node", "end")
    crowns = (
        partial_crowns.join(roots, ["site_id", "end"], "left")
        .groupBy("site_id", coalesce("root", "end").alias("crown"))
        .agg(
            max_by("end", "top").alias("summit"),
            F.max("top").alias("top_height"),
            (F.sum("n_pixels") * PIXEL_SIZE**2).alias("crown_area"),
            (F.sum("metres") / F.sum("n_pixels")).alias("mean_height"),
        )
    )
    centre = (((col(f"c{axis}") + 0.5) * PIXEL_SIZE).alias(axis) for axis in "xy")
    return with_cell_coordinates(crowns, "summit").select(
        "site_id", *centre, "top_height", "crown_area", "mean_height"
    )


def _trace_partial_crowns(
    pixels: pa.Table, radius_px: float, block_size: int
) -> pa.Table:
    """Return one row per path endpoint (``end``), which is a treetop or a margin pixel."""
    cx, cy, metres = (pixels[name].to_numpy() for name in ("cx", "cy", "metres"))
    x, y = (
        axis - pixels[name][0].as_py() * block_size
        for axis, name in zip((cx, cy), BLOCK_KEYS)
    )
    edge_distance = np.minimum.reduce([x, y, block_size - 1 - x, block_size - 1 - y])
    margin = int(radius_px)
    core_idx = np.flatnonzero(edge_distance >= 0)
    padded_size = block_size + 2 * margin
    flat_idx = (x + margin) * padded_size + y + margin
    pixel_lookup = np.full(padded_size * padded_size, -1)
    heights = np.append(metres, -np.inf)
    pixel_lookup[flat_idx] = parent = np.arange(len(pixels))

    highest = np.full(len(core_idx), -1)
    for dx, dy in np.argwhere(np.ones((2 * margin + 1,) * 2)) - margin:
        if dx * dx + dy * dy <= radius_px**2:
            neighbour = pixel_lookup[flat_idx[core_idx] + dx * padded_size + dy]
            highest = np.where(
                heights[neighbour] > heights[highest], neighbour, highest
            )
    parent[core_idx] = highest
    while not np.array_equal(parent, grandparent := parent[parent]):
        parent = grandparent

    endpoints, labels = np.unique(parent[core_idx], return_inverse=True)
    pixel_keys = cx * X_STRIDE + cy
    on_boundary = (edge_distance[core_idx] < margin) & (parent[core_idx] != core_idx)
    order = labels[on_boundary].argsort()
    boundary_offsets = (
        labels[on_boundary][order]
        .searchsorted(np.arange(len(endpoints) + 1))
        .astype(np.int32)
    )
    return pa.table(
        {
            "site_id": pixels["site_id"].take(endpoints),
            "end": pixel_keys[endpoints],
            "n_pixels": np.bincount(labels),
            "metres": np.bincount(labels, metres[core_idx]).astype(float),
            "top": pa.array(metres[endpoints], mask=edge_distance[endpoints] < 0),
            "rim": pa.ListArray.from_arrays(
                boundary_offsets, pixel_keys[core_idx[on_boundary]][order]
            ),
        }
    )
