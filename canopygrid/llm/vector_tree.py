"""Distributed construction of the upper levels of a cover tree.

Nodes that are too large for one task are split. Dense balls of half the node's radius become
separate children. In high dimensions most vectors fall outside these balls and would become
singleton children, so they are clustered around a few fallback centres instead. Centres are chosen
from a sample, but radii are computed over all vectors, so sampling only affects performance.
"""

from __future__ import annotations

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    length,
    pmod,
    when,
    xxhash64,
)

from canopygrid.llm.cover_tree import ROOT_RADIUS, refine_cover
from canopygrid.llm.documents import stored
from canopygrid.llm.texts import binary_array, flatten_bytes, mix64, hash_multipliers
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A vector, its path from the root to its current node, and its distance to that node's centre.
POINT_SCHEMA = (
    "vec_id long, unit binary, path array<long>, node long, centre binary, gap double"
)

_SAMPLE_SIZE, _MAX_BUNDLES = 256, 32

# Minimum fraction of the sample that a ball must contain to count as dense.
_DENSE_FRACTION = 1 / 16

# From this depth on, nodes are split by id hash, which guarantees termination for any input.
_MAX_DEPTH = 12

# Sibling leaves are shuffled together in groups (the ``rack`` column) of about this many vector
# bytes. Larger groups need less shuffling but produce fewer, longer tasks.
RACK_BYTES = 4 << 20


class VectorTree(NamedTuple):
    """Points assigned to their leaves, and the ``_summarise_nodes`` output for each level."""

    points: DataFrame
    levels: list[DataFrame]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode equal-length unit vectors from float64 bytes into a matrix with one row each."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return flatten_bytes(vectors)[0].view(np.float64).reshape(len(vectors), -1)


def build_vector_tree(
    points: DataFrame, leaf_size: int, min_radius: float
) -> VectorTree:
    """Split the root nodes of ``POINT_SCHEMA`` rows until no leaf exceeds ``leaf_size`` points."""
    leaf_point_dfs, levels = [], []
    while True:
        points = stored(points)
        levels.append(nodes := stored(_summarise_nodes(points, leaf_size)))
        oversized_nodes = nodes.filter("NOT is_leaf").select("node", "size", "radius")
        if oversized_nodes.isEmpty():
            return VectorTree(
                functools.reduce(DataFrame.union, leaf_point_dfs, points), levels
            )
        leaves = nodes.filter("is_leaf").select("node")
        leaf_point_dfs.append(points.join(leaves, "node").select(*points.columns))
        hash_split_radius = min_radius if len(levels) < _MAX_DEPTH else math.inf
        points = _split_nodes(
            points.join(oversized_nodes, "node"), leaf_size, hash_split_radius
        )


def _summarise_nodes(points: DataFrame, leaf_size: int) -> DataFrame:
    nodes = points.groupBy(
        "node", expr("try_element_at(path, -2) AS parent"), "centre"
    ).agg(
        F.max("gap").alias("radius"),
        F.min("vec_id").alias("lowest"),
        count("*").alias("size"),
        (count("*") <= leaf_size).alias("is_leaf"),
    )
    parent_key = coalesce("parent", "node")
    n_bytes = when(col("is_leaf"), col("size") * length("centre"))
    cumulative_bytes = F.sum(n_bytes).over(
        Window.partitionBy(parent_key).orderBy("node")
    )
    return nodes.withColumn(
        "rack", xxhash64(parent_key, floor(cumulative_bytes / RACK_BYTES))
    )


def _split_nodes(
    points: DataFrame, leaf_size: int, hash_split_radius: float
) -> DataFrame:
    """Assign points to child nodes, salting each node into groups of about the sample size."""
    bucket = pmod(xxhash64("vec_id", "node"), "size")
    schema = "node long, size long, centres binary, n_dense long, dense_radius double"
    samples = points.filter(bucket < _SAMPLE_SIZE).groupBy("node")
    splits = samples.applyInArrow(
        lambda sample: _choose_centres(leaf_size, sample), schema
    )
    salts = expr(f"explode(sequence(0L, (size - 1) div {_SAMPLE_SIZE}))")
    return (
        points.withColumn("salt", floor(bucket / _SAMPLE_SIZE))
        .groupBy("node", "salt")
        .cogroup(stored(splits).withColumn("salt", salts).groupBy("node", "salt"))
        .applyInArrow(
            lambda rows, split: _assign_to_children(hash_split_radius, rows, split),
            POINT_SCHEMA,
        )
    )


def _choose_centres(leaf_size: int, sample: pa.Table) -> pa.Table:
    """Choose a node's child centres: dense ball centres first, then fallback centres."""
    node, size, radius = (
        sample[name][0].as_py() for name in ("node", "size", "radius")
    )
    points = as_matrix(sample["unit"])[
        mix64(sample["vec_id"].to_numpy().view(np.uint64)).argsort()
    ]
    dense_radius = min(2.0 ** math.ceil(math.log2(max(radius, 1e-3))), ROOT_RADIUS) / 2
    ball_sizes = np.bincount(
        refine_cover(points, np.zeros(len(points), int), dense_radius)
    )
    dense_centres = points[
        np.flatnonzero(ball_sizes >= max(2, _DENSE_FRACTION * len(points)))
    ]
    fallback_centres = points[: min(_MAX_BUNDLES, math.ceil(1.5 * size / leaf_size))]
    centres = np.concatenate([dense_centres, fallback_centres]).tobytes()
    row = {
        "node": node,
        "size": size,
        "centres": centres,
        "n_dense": len(dense_centres),
    }
    return pa.Table.from_pylist([row | {"dense_radius": dense_radius}])


def _assign_to_children(
    hash_split_radius: float, rows: pa.Table, split: pa.Table
) -> pa.Table:
    point_rows = rows.select(["vec_id", "unit", "path", "node", "centre", "gap"])
    if not len(rows):
        return point_rows
    (split,), points = split.to_pylist(), as_matrix(rows["unit"])
    centres = np.frombuffer(split["centres"]).reshape(-1, points.shape[1])
    n_dense = split["n_dense"]
    child_ids = mix64(
        rows["node"].to_numpy()[:1].view(np.uint64) + hash_multipliers(len(centres))
    )
    # Hash scores break ties. They alone pick the child if a node is too compact to split spatially.
    hash_scores = (
        mix64(rows["vec_id"].to_numpy().view(np.uint64)[:, None] + child_ids) / 2.0**64
    )
    if rows["radius"][0].as_py() < hash_split_radius:
        child_idx = hash_scores.argmax(axis=1)
    else:
        scores = points @ centres.T + 1e-9 * hash_scores
        is_inside = scores[:, :n_dense] >= 1 - split["dense_radius"] ** 2 / 2
        scores[:, :n_dense] += np.where(is_inside, 4, -4)
        child_idx = scores.argmax(axis=1)
    nodes = child_ids.view(np.int64)[child_idx]
    path = rows["path"][0].as_py()
    return pa.table(
        {
            "vec_id": point_rows["vec_id"],
            "unit": point_rows["unit"],
            "path": [[*path, node] for node in nodes.tolist()],
            "node": nodes,
            "centre": binary_array(
                centres[child_idx], np.arange(len(child_idx) + 1) * points.shape[1]
            ),
            "gap": np.linalg.norm(points - centres[child_idx], axis=1),
        }
    )
