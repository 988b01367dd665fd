"""Distributed connected-component labelling for grid regions of any size.

Each block labels its core cells and a one-cell halo, and aggregates every local component
(``piece``). Boundary cells (``rim``) also appear in neighbouring blocks, which identifies the
components that belong to the same region. Only those cells take part in the cross-block merge.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, posexplode_outer

from canopygrid.functions.numeric import floor_div
from canopygrid.operators.blocks import BLOCK_KEYS, BLOCK_SIZE, assign_to_blocks
from canopygrid.operators.components import component_roots, local_component_roots
from canopygrid.scratch import materialise
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A cell's key is cx * X_STRIDE + cy, which sorts by cx, then cy.
X_STRIDE = 2**32
OFFSETS_4_CONNECTED = (-1, X_STRIDE, 1, -X_STRIDE)
OFFSETS_8_CONNECTED = (
    *OFFSETS_4_CONNECTED,
    X_STRIDE - 1,
    X_STRIDE + 1,
    1 - X_STRIDE,
    -1 - X_STRIDE,
)

# Components are first merged within superblocks of this many blocks per side, one task each.
BLOCKS_PER_SUPERBLOCK = 32

# A component is identified by the key of its first cell.
COMPONENT_SCHEMA = "piece bigint, rim array<bigint>"


def decode_cell_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode cell keys into ``cx`` and ``cy``."""
    x = (keys + X_STRIDE // 2) // X_STRIDE
    return x, keys - x * X_STRIDE


def find_sorted_indexes(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    indexes = np.searchsorted(sorted_values, targets).clip(max=sorted_values.size - 1)
    return np.where(sorted_values[indexes] == targets, indexes, -1)


class LabelledBlock:
    """A block's cells in key order, with the ``member`` cells labelled by connected component.

    ``beside`` holds the index of each cell's neighbour at each offset, and ``piece`` holds each
    cell's component label; both are -1 where there is none.
    """

    def __init__(self, block: pa.Table, offsets: Sequence[int], size: int):
        self.cells = block.sort_by([("cx", "ascending"), ("cy", "ascending")])
        self.x, self.y = self.cells["cx"].to_numpy(), self.cells["cy"].to_numpy()
        self.keys = self.x * X_STRIDE + self.y
        self.beside = find_sorted_indexes(
            self.keys, self.keys[:, None] + np.array(offsets)
        )

        is_member = self.cells["member"].to_numpy()
        cell_idx, offset_idx = np.nonzero(
            is_member[:, None] & (self.beside >= 0) & is_member[self.beside]
        )
        roots = local_component_roots(
            is_member.size, cell_idx, self.beside[cell_idx, offset_idx]
        )
        self._least, labels = np.unique(roots[is_member], return_inverse=True)
        self.piece = np.full(is_member.size, -1)
        self.piece[is_member] = labels

        x, y = (
            v - block[name][0].as_py() * size
            for v, name in zip((self.x, self.y), BLOCK_KEYS)
        )
        edge_distance = np.minimum.reduce([x, y, size - 1 - x, size - 1 - y])
        self.at_home = edge_distance >= 0
        self.counted = is_member & self.at_home
        self._on_rim = is_member & (edge_distance <= 0)

    def total(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values`` per component, excluding halo cells."""
        sums = np.zeros(self._least.size, np.int64)
        np.add.at(sums, self.piece[self.counted], (values * self.counted)[self.counted])
        return sums

    def extreme(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per component with ``np.minimum`` or ``np.maximum``."""
        result = values[self._least]
        is_member = self.piece >= 0
        reducer.at(result, self.piece[is_member], values[is_member])
        return result

    def lists(self, pieces: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Group ``values`` into one list per component, using the labels in ``pieces``."""
        order = np.argsort(pieces, kind="stable")
        offsets = np.searchsorted(pieces[order], np.arange(self._least.size + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))

    def pieces(self, scope: str, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Return one row per component: ``scope``, the ``COMPONENT_SCHEMA`` fields and ``columns``."""
        boundary_keys = self.lists(self.piece[self._on_rim], self.keys[self._on_rim])
        scope_ids = self.cells[scope].take(self._least)
        return pa.table(
            {
                scope: scope_ids,
                "piece": self.keys[self._least],
                "rim": boundary_keys,
                **columns,
            }
        )


def with_regions(pieces: DataFrame, scope: str, block_size: int) -> DataFrame:
    """Label each local component with the ``cx`` and ``cy`` of its region's lowest-key cell."""

    def link_superblock(boundary_cells: pa.Table) -> pa.Table:
        component_ids = boundary_cells["piece"].to_numpy()
        cell_keys = boundary_cells["cell"].to_numpy()
        nodes, node_idx = np.unique(
            np.concatenate([component_ids, cell_keys]), return_inverse=True
        )
        roots = nodes[local_component_roots(nodes.size, *np.split(node_idx, 2))]
        # Only cells that identify a component are needed downstream.
        is_relabelled = np.isin(nodes, component_ids) & (nodes != roots)
        scope_ids = np.full(is_relabelled.sum(), boundary_cells[scope][0].as_py())
        return pa.table(
            {
                scope: scope_ids,
                "node": nodes[is_relabelled],
                "root": roots[is_relabelled],
            }
        )

    pieces = materialise(pieces)
    superblock_size = block_size * BLOCKS_PER_SUPERBLOCK
    boundary_cells = with_cell_coordinates(
        pieces.select(scope, "piece", explode("rim").alias("cell")), "cell"
    )
    links = (
        boundary_cells.withColumns(
            {
                "cx": floor_div("cx", superblock_size),
                "cy": floor_div("cy", superblock_size),
            }
        )
        .groupBy(scope, "cx", "cy")
        .applyInArrow(link_superblock, f"{scope} bigint, node bigint, root bigint")
    )
    roots = component_roots(links, scope).withColumnRenamed("node", "piece")
    joined = pieces.join(roots, [scope, "piece"], "left")
    return with_cell_coordinates(joined, "coalesce(root, piece)").drop(
        "piece", "rim", "root"
    )


def with_cell_coordinates(df: DataFrame, key_expr: str) -> DataFrame:
    """Add ``cx`` and ``cy``, decoded from a cell key given as a SQL expression."""
    x_expr = f"shiftright({key_expr} + {X_STRIDE // 2}, 32)"
    return df.selectExpr(
        "*", f"{x_expr} AS cx", f"{key_expr} - {x_expr} * {X_STRIDE} AS cy"
    )


def find_gaps(cells: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Find the 8-connected regions of null heights in each tile.

    Returns the first cell's ``cx`` and ``cy``, ``n_cells``, ``span_x``, ``span_y``, and
    ``n_border``, the number of other cells adjacent to the region.
    """

    def label_block(cells: pa.Table) -> pa.Table:
        block = LabelledBlock(cells, OFFSETS_8_CONNECTED, block_size)
        neighbour_labels = np.where(block.beside >= 0, block.piece[block.beside], -1)
        cell_idx, offset_idx = np.nonzero(
            (block.at_home & (block.piece < 0))[:, None] & (neighbour_labels >= 0)
        )
        labels, border_idx = np.divmod(
            np.unique(neighbour_labels[cell_idx, offset_idx] * len(cells) + cell_idx),
            len(cells),
        )
        return block.pieces(
            "tile_id",
            n_cells=block.total(1),
            max_cx=block.extreme(np.maximum, block.x),
            min_cy=block.extreme(np.minimum, block.y),
            max_cy=block.extreme(np.maximum, block.y),
            border=block.lists(labels, block.keys[border_idx]),
        )

    flagged = cells.selectExpr("tile_id", "cx", "cy", "height IS NULL AS member")
    components = (
        assign_to_blocks(flagged, 1, block_size)
        .groupBy("tile_id", *BLOCK_KEYS)
        .applyInArrow(
            label_block,
            f"tile_id bigint, {COMPONENT_SCHEMA}, n_cells bigint, "
            "max_cx bigint, min_cy bigint, max_cy bigint, border array<bigint>",
        )
    )
    # A cell can border two components of the same gap, so count border cells after merging.
    borders = with_regions(components, "tile_id", block_size).select(
        "*", posexplode_outer("border").alias("border_no", "border_cell")
    )
    return borders.groupBy("tile_id", "cx", "cy").agg(
        expr("sum(IF(border_no > 0, 0, n_cells)) AS n_cells"),
        expr("max(max_cx) - cx + 1 AS span_x"),
        expr("max(max_cy) - min(min_cy) + 1 AS span_y"),
        expr("count(DISTINCT border_cell) AS n_border"),
    )
