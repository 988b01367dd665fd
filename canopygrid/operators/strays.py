"""Radius outlier detection: flag lidar points with too few neighbours in 3D."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, rint, when

from canopygrid.functions.numeric import finite_or_null, floor_div
from canopygrid.joins import join_dimension
from canopygrid.lots import (
    SHARD_COLUMN,
    shard_count,
    map_shards,
    shard_id,
    lot_rows,
    combine_by_key,
    sort_table,
    runs,
)
from canopygrid.operators.blocks import BLOCK_KEYS, assign_to_blocks, is_in_block_core
from canopygrid.operators.cells import has_position
from canopygrid.scratch import materialise
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MM_PER_METRE = 1000
_AXES = ["cx", "cy", "cz"]
_POSITION_KEY = ["tile_id", *_AXES]
_TILE_BLOCK_KEY = ["tile_id", *BLOCK_KEYS]
_VOXEL_KEY = [*_TILE_BLOCK_KEY, "cube_x", "cube_y", "cube_z"]

_RADII_PER_BLOCK = 16
_PAIRS_PER_BATCH = 500_000


def has_finite_position() -> Column:
    """Return whether ``x``, ``y`` and ``z`` are all finite. The result is never null."""
    return has_position() & finite_or_null("z").isNotNull()


def with_outlier_flag(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Flag points as ``stray`` if they have fewer than ``min_neighbours`` within ``radius_m``.

    Neighbours are the other distinct positions in the same tile, rounded to whole millimetres, so
    duplicate points count once. Points without a finite position are neither outliers nor
    neighbours.

    All positions in a small enough voxel are within the radius of each other, so dense voxels are
    pruned by count alone. The remaining candidates have bounded density, so the neighbour search
    takes linear time however dense the point cloud is.

    Positions are shuffled once, into blocks with a halo, and compared within each task. Skewed
    blocks that exceed the bucket row limit fall back to joins, which give the same result.
    """
    radius_mm = round(radius_m * _MM_PER_METRE)
    if radius_mm < 1:
        raise ValueError("the distance must be at least a millimetre")
    spark = points.sparkSession
    block_size = _RADII_PER_BLOCK * max(radius_mm, _MM_PER_METRE)
    coords_mm = {
        f"c{axis}": rint(col(axis) * _MM_PER_METRE).cast("bigint") for axis in "xyz"
    }
    positions = (
        points.filter(has_finite_position())
        .withColumns(coords_mm)
        .select(*_POSITION_KEY)
    )
    positions = assign_to_blocks(positions, radius_mm, block_size).withColumn(
        "at_home", is_in_block_core(block_size)
    )
    block_counts = positions.groupBy(*_TILE_BLOCK_KEY).count()
    metrics = Observation()
    block_counts = block_counts.observe(
        metrics, F.sum("count").alias("all"), F.max("count").alias("largest")
    )
    skewed_blocks = materialise(
        block_counts.filter(col("count") > lot_rows(spark)).drop("count")
    )
    n_positions, max_block_rows = (
        metrics.get[name] or 0 for name in ("all", "largest")
    )

    outlier_dfs = []
    if max_block_rows > lot_rows(spark):
        skewed_positions = join_dimension(
            positions, skewed_blocks, _TILE_BLOCK_KEY, "left_semi"
        )
        outlier_dfs.append(
            _find_outliers_by_join(radius_mm, min_neighbours, skewed_positions)
        )
        positions = join_dimension(
            positions, skewed_blocks, _TILE_BLOCK_KEY, "left_anti"
        )
    n_shards = shard_count(spark, n_positions)
    tables = [
        (
            positions.withColumn(SHARD_COLUMN, shard_id(_TILE_BLOCK_KEY, n_shards)),
            combine_by_key(positions.columns),
        )
    ]
    find_outliers = functools.partial(
        _find_outliers_in_bucket, radius_mm, min_neighbours
    )
    outlier_dfs.append(
        map_shards(
            tables, n_shards, find_outliers, positions.select(*_POSITION_KEY).schema
        )
    )

    outliers = materialise(
        functools.reduce(DataFrame.union, outlier_dfs).withColumn("stray", lit(True))
    )
    keyed_points = points.withColumns(
        {name: when(has_finite_position(), coord) for name, coord in coords_mm.items()}
    )
    flagged = join_dimension(keyed_points, outliers, _POSITION_KEY, "left").fillna(
        False, "stray"
    )
    return flagged.select(*points.columns, "stray")


def _inner_voxel_size(reach: int) -> int:
    """Return the edge length of a voxel whose positions are all within ``reach`` of each other."""
    return int(reach / math.sqrt(3)) + 1


def _find_outliers_in_bucket(
    reach: int, min_neighbours: int, spots: pa.Table
) -> Iterator[pa.Table]:
    if not len(spots):
        return
    spots = sort_table(spots, _TILE_BLOCK_KEY)
    block_counts = [
        span.stop - span.start for span in runs(spots, _TILE_BLOCK_KEY).values()
    ]
    block_ids = np.repeat(np.arange(len(block_counts)), block_counts)
    coords = np.array([spots[axis].to_numpy() for axis in _AXES])
    coords[:2] -= np.minimum.reduceat(
        coords[:2], np.cumsum(block_counts) - block_counts, axis=1
    )[:, block_ids]

    inner_voxel_ids, _ = _compute_voxel_ids(block_ids, coords, _inner_voxel_size(reach))
    _, inverse, voxel_counts = np.unique(
        inner_voxel_ids, return_inverse=True, return_counts=True
    )
    is_candidate = (voxel_counts[inverse] <= min_neighbours) & spots[
        "at_home"
    ].to_numpy()

    voxel_ids, column_offsets = _compute_voxel_ids(block_ids, coords, reach)
    order = np.argsort(voxel_ids)
    voxel_ids, coords, candidates = (
        voxel_ids[order],
        coords[:, order],
        np.flatnonzero(is_candidate[order]),
    )
    # Each position's count includes the position itself.
    n_in_radius = np.zeros(len(voxel_ids), np.int64)
    for offset in column_offsets:
        query_idx = candidates
        start, end = (
            np.searchsorted(voxel_ids, voxel_ids[query_idx] + offset + dz)
            for dz in (-1, 2)
        )
        while (
            is_active := (start < end) & (n_in_radius[query_idx] <= min_neighbours)
        ).any():
            query_idx, start, end = (
                query_idx[is_active],
                start[is_active],
                end[is_active],
            )
            batch_width = min(
                max(1, _PAIRS_PER_BATCH // len(query_idx)),
                math.ceil((end - start).mean()),
            )
            neighbour_idx = start[:, None] + np.arange(batch_width)
            deltas = (
                axis.take(neighbour_idx, mode="clip") - axis[query_idx, None]
                for axis in coords
            )
            is_in_radius = (sum(delta * delta for delta in deltas) <= reach**2) & (
                neighbour_idx < end[:, None]
            )
            n_in_radius[query_idx] += is_in_radius.sum(axis=1)
            start = start + batch_width
        candidates = candidates[n_in_radius[candidates] <= min_neighbours]
    yield spots.take(order[candidates])


def _compute_voxel_ids(
    block_ids: np.ndarray, coords: np.ndarray, voxel_size: int
) -> tuple[np.ndarray, list[int]]:
    """Return voxel ids, consecutive along z, and the id offsets of the 3x3 column neighbourhood."""
    x, y, z = coords // voxel_size + 1
    # Collapse each run of empty layers into one, so that ids stay small for any height range.
    layers, layer_idx = np.unique(z, return_inverse=True)
    z = np.minimum(np.diff(layers, prepend=layers[0] - 1), 2).cumsum()[layer_idx]
    n_x, n_y, n_z = (int(axis.max()) + 2 for axis in (x, y, z))
    column_offsets = [
        (dx * n_y + dy) * n_z for dx, dy in itertools.product((0, -1, 1), repeat=2)
    ]
    return ((block_ids * n_x + x) * n_y + y) * n_z + z, column_offsets


def _find_outliers_by_join(
    reach: int, min_neighbours: int, spots: DataFrame
) -> DataFrame:
    spots = materialise(spots.distinct())
    with_inner_voxels = spots.withColumns(_voxel_columns(_inner_voxel_size(reach)))
    sparse_voxels = (
        with_inner_voxels.groupBy(*_VOXEL_KEY)
        .count()
        .filter(col("count") <= min_neighbours)
    )
    candidates = with_inner_voxels.filter("at_home").join(
        sparse_voxels, _VOXEL_KEY, "left_semi"
    )
    candidates = candidates.withColumns(_voxel_columns(reach))
    for name in _VOXEL_KEY[-3:]:
        candidates = candidates.withColumn(
            name, expr(f"explode(sequence({name} - 1, {name} + 1))")
        )

    neighbours = spots.withColumns(_voxel_columns(reach)).withColumnsRenamed(
        dict(zip(_AXES, "xyz"))
    )
    squared_distance = " + ".join(
        f"(c{axis} - {axis}) * (c{axis} - {axis})" for axis in "xyz"
    )
    # Each position's count includes the position itself.
    pairs_in_radius = candidates.join(neighbours, _VOXEL_KEY).filter(
        f"{squared_distance} <= {reach**2}"
    )
    neighbour_counts = pairs_in_radius.groupBy(*_POSITION_KEY).count()
    return neighbour_counts.filter(col("count") <= min_neighbours).select(
        *_POSITION_KEY
    )


def _voxel_columns(voxel_size: int) -> dict[str, Column]:
    return {f"cube_{axis}": floor_div(f"c{axis}", voxel_size) for axis in "xyz"}
