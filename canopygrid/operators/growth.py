"""Run multiple rounds of median filling in a single shuffle.

After n rounds, a value depends only on inputs within n cells of it. A block with a margin of n
cells can therefore run n rounds independently on a small dense array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canopygrid.joins import join_dimension
from canopygrid.operators.blocks import (
    BLOCK_KEYS,
    BLOCK_SIZE,
    assign_to_blocks,
    is_in_block_core,
)
from canopygrid.operators.cells import TILE_CELL_KEYS, tile_extents
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NEIGHBOUR_DX = np.array([-1, -1, -1, 0, 0, 1, 1, 1])
_NEIGHBOUR_DY = np.array([-1, 0, 1, -1, 1, -1, 0, 1])


def propagate_heights(
    active: DataFrame, keys: Sequence[str], n_rounds: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Run up to ``n_rounds`` more fill rounds and return the cells whose ``height`` was null.

    ``active`` contains the unfilled cells and those filled in the previous round.
    """

    def fill_block(block: pa.Table) -> pa.Table:
        x, y = (block[axis].to_numpy() for axis in ("cx", "cy"))
        cell_idx = (x - x.min() + 1, y - y.min() + 1)
        heights = np.full((np.ptp(x) + 3, np.ptp(y) + 3), np.nan)
        heights[cell_idx] = block["height"].to_numpy()
        fillable = np.zeros(heights.shape, bool)
        fillable[cell_idx] = was_unfilled = np.isnan(heights[cell_idx])

        fill_rounds = _fill_from_neighbours(heights, fillable, n_rounds)[cell_idx]
        last_round = block["fill_round"].fill_null(0).to_numpy().max()
        for name, values in (
            ("height", heights[cell_idx]),
            ("fill_round", fill_rounds + last_round),
        ):
            column = pa.array(values, mask=fill_rounds == 0)
            block = block.set_column(block.column_names.index(name), name, column)
        return block.filter(was_unfilled)

    blocks = assign_to_blocks(active, n_rounds, block_size)
    filled = blocks.groupBy(*keys, *BLOCK_KEYS).applyInArrow(fill_block, blocks.schema)
    return filled.filter(is_in_block_core(block_size)).drop(*BLOCK_KEYS)


def propagate_ground(
    cells: DataFrame, n_rounds: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Propagate ``z_ground`` for ``n_rounds`` across all positions in each tile's bounding box.

    Returns the positions that end up with a value, and their ``fill_round`` (0 if measured).
    """

    def fill_block(block: pa.Table) -> pa.Table:
        metadata = block.slice(0, 1).to_pylist()[0]
        x, y = (block[axis].to_numpy() for axis in ("cx", "cy"))
        xs, ys = (
            np.arange(v.min() - n_rounds - 1, v.max() + n_rounds + 2) for v in (x, y)
        )
        ground = np.full((xs.size, ys.size), np.nan)
        ground[x - xs[0], y - ys[0]] = block["z_ground"].to_numpy()
        in_tile = np.outer(
            (metadata["min_cx"] <= xs) & (xs <= metadata["max_cx"]),
            (metadata["min_cy"] <= ys) & (ys <= metadata["max_cy"]),
        )

        fill_rounds = _fill_from_neighbours(ground, in_tile, n_rounds)
        in_core = np.outer(
            xs // block_size == metadata["block_x"],
            ys // block_size == metadata["block_y"],
        )
        cell_idx = np.nonzero(in_core & ~np.isnan(ground))
        return pa.table(
            {
                "tile_id": np.full(cell_idx[0].size, metadata["tile_id"]),
                "cx": xs[cell_idx[0]],
                "cy": ys[cell_idx[1]],
                "z_ground": ground[cell_idx],
                "fill_round": fill_rounds[cell_idx],
            }
        )

    measured = cells.filter("z_ground IS NOT NULL").select(*TILE_CELL_KEYS, "z_ground")
    blocks = assign_to_blocks(
        join_dimension(measured, tile_extents(cells), "tile_id"), n_rounds, block_size
    )
    return blocks.groupBy("tile_id", *BLOCK_KEYS).applyInArrow(
        fill_block,
        "tile_id bigint, cx bigint, cy bigint, z_ground double, fill_round int",
    )


def _fill_from_neighbours(
    values: np.ndarray, fillable: np.ndarray, n_rounds: int
) -> np.ndarray:
    """Fill NaNs in place with the median of their known neighbours.

    Returns the round in which each cell was filled, or 0 if it wasn't. Cells on the array's border
    are never filled.
    """
    fill_rounds = np.zeros(values.shape, np.int32)
    for round_no in range(1, n_rounds + 1):
        known = ~np.isnan(values)
        near_known = known[:-2] | known[1:-1] | known[2:]
        near_known = near_known[:, :-2] | near_known[:, 1:-1] | near_known[:, 2:]
        x, y = (
            inner_idx + 1
            for inner_idx in np.nonzero(near_known & (fillable & ~known)[1:-1, 1:-1])
        )
        if not x.size:
            break
        neighbours = np.sort(
            values[x[:, None] + _NEIGHBOUR_DX, y[:, None] + _NEIGHBOUR_DY], axis=1
        )
        n_known = (~np.isnan(neighbours)).sum(axis=1)
        row_idx = np.arange(x.size)
        values[x, y] = (
            neighbours[row_idx, (n_known - 1) // 2] + neighbours[row_idx, n_known // 2]
        ) / 2
        fill_rounds[x, y] = round_no
    return fill_rounds
