"""Cover trees over a few thousand unit vectors, with level-by-level dual-tree traversal.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The maximum distance between two unit vectors.
ROOT_RADIUS = 2.0

# Distances derived from cosines have a rounding error of about 1e-7, so bounds need a tolerance.
DISTANCE_TOLERANCE = 1e-6

_CENTRE_BATCH_SIZE = 256


class CoverTree(NamedTuple):
    """A cover tree in which ``centres[level, i]`` covers point i within radius 2 / 2^level.

    A node is identified by its centre, which is also a centre at all deeper levels. Child nodes
    partition their parent's points, and at the leaf level every point is its own node.
    """

    points: np.ndarray
    centres: np.ndarray


class _Nodes(NamedTuple):
    """A subset of the nodes at one level, with their points and each point's node index."""

    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray
    points: np.ndarray
    node_of_point: np.ndarray


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def min_cover_radius(threshold: float) -> float:
    """Return the radius below which more levels resolve few pairs at the cosine ``threshold``."""
    return max(float(cosine_to_distance(threshold)) / 4, 1e-3)


def build_cover_tree(points: np.ndarray, threshold: float) -> CoverTree:
    """Build a cover tree whose radius halves at each level, down to ``min_cover_radius``."""
    levels = [np.zeros(len(points), np.int32)]
    for level in range(
        1, math.ceil(math.log2(ROOT_RADIUS / min_cover_radius(threshold)))
    ):
        levels.append(refine_cover(points, levels[-1], ROOT_RADIUS / 2**level))
    return CoverTree(
        points, np.stack([*levels, np.arange(len(points), dtype=np.int32)])
    )


def refine_cover(points: np.ndarray, parents: np.ndarray, radius: float) -> np.ndarray:
    """Cover each parent's points with balls whose centres are more than ``radius`` apart."""
    min_cosine = 1 - radius**2 / 2

    def covers(centre_ids: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
        within_radius = points[centre_ids] @ points[point_ids].T >= min_cosine
        return within_radius & (parents[centre_ids, None] == parents[point_ids])

    centres = parents.copy()
    uncovered = np.flatnonzero((points * points[parents]).sum(axis=1) < min_cosine)
    while len(uncovered):
        batch = uncovered[:_CENTRE_BATCH_SIZE]
        covers_later = np.triu(covers(batch, batch), 1)
        is_centre = np.ones(len(batch), bool)
        for row in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~covers_later[row]
        new_centres = batch[is_centre]
        covered = covers(new_centres, uncovered)
        centres[uncovered] = new_centres[covered.argmax(axis=0)]
        centres[new_centres] = new_centres
        uncovered = uncovered[~covered.any(axis=0)]
    return centres


def close_pairs(tree_a: CoverTree, tree_b: CoverTree, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the cross-tree pairs with cosine similarity >= ``threshold``.

    A node pair is pruned when its distance bounds rule out any match, and accepted when they
    guarantee that all its point pairs match. Only the remaining pairs' children are compared.
    """
    max_dist = cosine_to_distance(threshold)
    depth = len(tree_a.centres)
    matches = np.zeros((len(tree_a.points), len(tree_b.points)), bool)
    active_a = np.zeros(1, int)
    active_b = np.zeros(1, int)
    is_active = np.ones((1, 1), bool)
    for level in range(1, depth):
        a = _child_nodes(tree_a, level, active_a)
        b = _child_nodes(tree_b, level, active_b)
        is_active = is_active[a.parents][:, b.parents]
        cosines = tree_a.points[a.centres] @ tree_b.points[b.centres].T
        dists = cosine_to_distance(cosines)
        margin = a.radii[:, None] + (b.radii + DISTANCE_TOLERANCE)
        accepted = is_active & (
            cosines >= threshold if level == depth - 1 else dists + margin <= max_dist
        )
        if accepted.any():
            matches[np.ix_(a.points, b.points)] |= accepted[a.node_of_point][
                :, b.node_of_point
            ]
        is_active &= ~accepted & (dists - margin <= max_dist)
        rows = is_active.any(axis=1)
        cols = is_active.any(axis=0)
        active_a = a.centres[rows]
        active_b = b.centres[cols]
        is_active = is_active[rows][:, cols]
    return matches


def _child_nodes(tree: CoverTree, level: int, parents: np.ndarray) -> _Nodes:
    point_ids = np.flatnonzero(np.isin(tree.centres[level - 1], parents))
    assigned_centres = tree.centres[level, point_ids]
    centres, node_of_point = np.unique(assigned_centres, return_inverse=True)
    radii = np.zeros(len(centres))
    dists = np.linalg.norm(
        tree.points[point_ids] - tree.points[assigned_centres], axis=1
    )
    np.maximum.at(radii, node_of_point, dists)
    parent_indices = parents.searchsorted(tree.centres[level - 1, centres])
    return _Nodes(centres, radii, parent_indices, point_ids, node_of_point)
