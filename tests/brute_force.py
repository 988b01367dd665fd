"""Brute-force reference implementations of the jobs' geometry operations."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterator, Sequence

Cell = tuple[int, int]

OFFSETS_4_CONNECTED = ((1, 0), (-1, 0), (0, 1), (0, -1))
OFFSETS_8_CONNECTED = (*OFFSETS_4_CONNECTED, (1, 1), (1, -1), (-1, 1), (-1, -1))


def is_inside(x: float, y: float, rings: Sequence[Sequence[Sequence[float]]]) -> bool:
    """Return whether a point is in a polygon, by casting a ray east (even-odd rule)."""
    crossings = 0
    for edge in itertools.chain.from_iterable(map(itertools.pairwise, rings)):
        (x1, y1), (x2, y2) = sorted(edge, key=lambda vertex: vertex[1])
        crossings += y1 <= y < y2 and x1 + (y - y1) * (x2 - x1) / (y2 - y1) > x
    return crossings % 2 == 1


def beside(cell: Cell, offsets: Sequence[Cell]) -> list[Cell]:
    return [(cell[0] + dx, cell[1] + dy) for dx, dy in offsets]


def find_connected_components(
    cells: Collection[Cell], offsets: Sequence[Cell]
) -> Iterator[set[Cell]]:
    """Yield the connected components of the cells, using flood fill."""
    unvisited = set(cells)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for cell in frontier for neighbour in beside(cell, offsets)
            } & unvisited
            unvisited -= frontier
        yield component
