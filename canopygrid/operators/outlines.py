"""Find connected stands of tall vegetation and polygonise them.

A stand's boundary consists of its outward-facing pixel edges, directed so that the stand lies on
their left. Rings contained in one block are traced there. For rings that cross blocks, each block
traces its open *chains* and keeps only their vertices. The chains are then stitched together per
stand, so the data collected for a stand is no larger than its WKT.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
)

from canopygrid.operators.blocks import BLOCK_KEYS, BLOCK_SIZE, assign_to_blocks
from canopygrid.operators.frames import PIXEL_SIZE
from canopygrid.operators.regions import (
    COMPONENT_SCHEMA,
    OFFSETS_4_CONNECTED,
    X_STRIDE,
    LabelledBlock,
    find_sorted_indexes,
    decode_cell_keys,
    with_regions,
)
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Key offsets for a pixel's south, east, north and west edges: to the start vertex, and from there
# to the end vertex. An edge is encoded as 4 * (start vertex key) + its direction index.
_EDGE_START = np.array([0, X_STRIDE, X_STRIDE + 1, 1])
_EDGE_STEP = np.array([X_STRIDE, 1, -X_STRIDE, -1])

_RING_ARROW_TYPE = pa.struct([("is_hole", pa.bool_()), ("text", pa.string())])
_RINGS_SQL_TYPE = "array<struct<is_hole: boolean, text: string>>"


def find_stands(
    tall_pixels: DataFrame, *, whole: bool = True, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the 4-connected regions of the given mosaic pixels.

    Returns ``site_id``, the centre ``x`` and ``y`` of the first pixel, ``n_pixels``, ``max_code``,
    ``perimeter_m`` and the ``wkt`` of a valid polygon with its holes. If ``whole`` is false, stands
    are split at block boundaries, which bounds the row size however large the forest is.
    """

    def label_block(pixels: pa.Table) -> pa.Table:
        block = LabelledBlock(pixels, OFFSETS_4_CONNECTED, block_size)
        pixel_idx, direction = np.nonzero(block.beside < 0)
        edges = (block.keys[pixel_idx] + _EDGE_START[direction]) * 4 + direction
        order = np.argsort(edges)
        edges, labels, in_core = (
            edges[order],
            block.piece[pixel_idx[order]],
            block.at_home[pixel_idx[order]],
        )

        # Where two pixels touch diagonally, the next edge depends on whether they share a stand.
        shares_start = np.diff(edges // 4) == 0
        at_junction = np.append(shares_start, False) | np.append(False, shares_start)
        ring_starts, rings, chains = [], [], []
        for ring in map(np.array, _trace_rings(edges, edges, labels)):
            if in_core[ring].all():
                ring_starts.append(ring[0])
                rings.append(_serialise_ring(edges[ring]))
            else:
                chains += _extract_open_chains(ring, edges, in_core, at_junction)
        return block.pieces(
            "site_id",
            n_pixels=block.total(1),
            n_sides=block.total((block.beside < 0).sum(axis=1)),
            max_code=block.extreme(np.maximum, block.cells["code"].to_numpy()),
            rings=block.lists(labels[ring_starts], pa.array(rings, _RING_ARROW_TYPE)),
            chains=block.lists(
                labels[[chain[0] for chain in chains]],
                pa.array([edges[chain] for chain in chains], pa.list_(pa.int64())),
            ),
        )

    # Number rows northward so that the first pixel has the minimum x, then the minimum y.
    cells = tall_pixels.selectExpr(
        "site_id", "grid_col AS cx", "-1 - grid_row AS cy", "code"
    )
    components = (
        assign_to_blocks(
            cells.withColumn("member", lit(True)), 1 if whole else 0, block_size
        )
        .groupBy("site_id", *BLOCK_KEYS)
        .applyInArrow(
            label_block,
            f"site_id bigint, {COMPONENT_SCHEMA}, n_pixels bigint, n_sides bigint, max_code int, "
            f"rings {_RINGS_SQL_TYPE}, chains array<array<bigint>>",
        )
    )
    stands = (
        with_regions(components, "site_id", block_size)
        .groupBy("site_id", "cx", "cy")
        .agg(
            F.sum("n_pixels").alias("n_pixels"),
            F.max("max_code").alias("max_code"),
            (F.sum("n_sides") * PIXEL_SIZE).alias("perimeter_m"),
            flatten(collect_list("rings")).alias("rings"),
            flatten(collect_list("chains")).alias("chains"),
        )
    )
    rings = sort_array(
        concat("rings", arrow_udf(_assemble_rings, _RINGS_SQL_TYPE)("chains"))
    )
    return stands.select(
        "site_id",
        ((col("cx") + 0.5) * PIXEL_SIZE).alias("x"),
        ((col("cy") + 0.5) * PIXEL_SIZE).alias("y"),
        "n_pixels",
        "max_code",
        "perimeter_m",
        concat(lit("POLYGON("), array_join(rings["text"], ","), lit(")")).alias("wkt"),
    )


def _extract_open_chains(
    ring: np.ndarray, edges: np.ndarray, in_core: np.ndarray, at_junction: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a ring's chains in the block core as indexes of their first, last and turning edges."""
    ring = np.roll(ring, -np.argmin(in_core[ring]))
    split_points = np.flatnonzero(np.diff(in_core[ring]) | at_junction[ring[1:]]) + 1
    for chain in np.split(ring, split_points):
        if in_core[chain[0]]:
            keep_mask = np.diff(edges[chain] % 4, prepend=-1) != 0
            keep_mask[-1] = True
            yield chain[keep_mask]


def _assemble_rings(stands: pa.Array) -> pa.Array:
    """Assemble each stand's open chains into closed rings."""

    def stitch_chains(stand: pa.ListScalar) -> Iterator[tuple[bool, str]]:
        chains = sorted(
            (chain.values.to_numpy() for chain in stand), key=lambda chain: chain[0]
        )
        first_edges, last_edges = (
            np.array([chain[end] for chain in chains]) for end in (0, -1)
        )
        for ring in _trace_rings(first_edges, last_edges, np.zeros(len(chains))):
            edges = np.concatenate([chains[chain_idx] for chain_idx in ring])
            yield _serialise_ring(np.roll(edges, -edges.argmin()))

    return pa.array(
        [[*stitch_chains(stand)] if len(stand) else [] for stand in stands],
        pa.list_(_RING_ARROW_TYPE),
    )


def _trace_rings(
    first_edges: np.ndarray, last_edges: np.ndarray, labels: np.ndarray
) -> Iterator[list[int]]:
    """Link chains into rings of chain indexes. The chains must be sorted by their first edge.

    Where two pixels with the same label touch only diagonally, the ring turns right onto the other
    pixel. This produces an exterior ring and a hole that touch, instead of a self-touching ring.
    """
    start, direction = np.divmod(last_edges, 4)
    end = start + _EDGE_STEP[direction]
    successors = np.full(first_edges.size, -1)
    for left_turns in (1, 0, -1):
        matches = find_sorted_indexes(
            first_edges, end * 4 + (direction + left_turns) % 4
        )
        successors = np.where(
            (matches >= 0) & (labels[matches] == labels), matches, successors
        )

    unvisited = dict(enumerate(successors.tolist()))
    for chain_idx in range(first_edges.size):
        ring = []
        while chain_idx in unvisited:
            ring.append(chain_idx)
            chain_idx = unvisited.pop(chain_idx)
        if ring:
            yield ring


def _serialise_ring(edges: np.ndarray) -> tuple[bool, str]:
    """Return whether a ring is a hole, and its WKT. Exterior rings start on a south edge."""
    start, direction = np.divmod(edges, 4)
    x, y = decode_cell_keys(start[direction != np.roll(direction, 1)])
    vertices = [
        f"{vx} {vy}"
        for vx, vy in zip((x * PIXEL_SIZE).tolist(), (y * PIXEL_SIZE).tolist())
    ]
    return bool(direction[0]), f"({','.join(vertices)},{vertices[0]})"
