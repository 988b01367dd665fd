"""Partition grids into square blocks with overlapping margins for neighbourhood operations.

Block size is bounded regardless of the size of the tile or site, and only cells near a block
boundary are replicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

BLOCK_SIZE = 256
BLOCK_KEYS = ("block_x", "block_y")


def assign_to_blocks(
    cells: DataFrame, margin: int, size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each cell (``cx``, ``cy``) to its own block and all blocks within ``margin`` cells."""
    for block_key, axis in zip(BLOCK_KEYS, ("cx", "cy")):
        first = f"floor(({axis} - {margin}) / {size})"
        last = f"floor(({axis} + {margin}) / {size})"
        cells = cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS {block_key}"
        )
    return cells


def is_in_block_core(size: int = BLOCK_SIZE) -> Column:
    """Return whether a cell lies inside its assigned block rather than in the margin."""
    return expr(f"floor(cx / {size}) = block_x AND floor(cy / {size}) = block_y")
