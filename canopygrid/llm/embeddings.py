"""Near-duplicate embedding detection using an exact dual-tree traversal of a cover tree.

Spark traverses the upper levels as a DataFrame of node pairs. Covering radii are used to prune
pairs that are too far apart and to accept pairs whose vectors must all match, so a large cluster of
near-duplicates is counted without pairwise comparisons. Unresolved leaf pairs between two groups of
sibling leaves (``rack``) go to a single task, which receives each leaf once. The task continues the
traversal within the leaves and emits one count and one edge per vector.

Pruning effectiveness depends on the data. Vectors spread uniformly over many dimensions leave most
leaf pairs unresolved, making the runtime quadratic in the number of vectors per label.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    struct,
)

from canopygrid.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    build_cover_tree,
    close_pairs,
    cosine_to_distance,
    min_cover_radius,
)
from canopygrid.llm.documents import stored
from canopygrid.llm.graph import connected_components, local_connected_components
from canopygrid.llm.texts import Batches, as_bytes, sizes_to_bounds
from canopygrid.llm.vector_tree import VectorTree, as_matrix, build_vector_tree
from canopygrid.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)


def near_duplicate_vectors(
    vectors: DataFrame, *, threshold: float = 0.93, leaf_size: int = 2048
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the minimum id in its
    connected component) and ``kept`` (whether the row has that id). ``leaf_size`` bounds per-task
    memory and does not affect the result.

    A row has no links if its label is null, or its vector is null, zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Rows that share an id are
    deduplicated by keeping the smallest label and vector. Rows with a null id are excluded.
    """
    content = struct("label", col("embedding").cast("array<double>").alias("embedding"))
    deduplicated = (
        vectors.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(content).alias("content"))
        .select("vec_id", "content.*")
    )
    tree = build_vector_tree(
        _assign_root_nodes(deduplicated), leaf_size, min_cover_radius(threshold)
    )
    pairs = _traverse(tree, float(cosine_to_distance(threshold)))
    leaf_matches = _compare_leaves(tree, pairs.filter("NOT is_close"), threshold)
    matches = stored(
        leaf_matches.unionByName(
            _link_fully_matched_nodes(tree, pairs.filter("is_close"))
        )
    )

    counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(
        matches.filter("root < vec_id").withColumnRenamed("vec_id", "node")
    )
    return (
        deduplicated.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def _assign_root_nodes(rows: DataFrame) -> DataFrame:
    """Normalise valid vectors and assign one origin-centred root node per label and dimension."""
    valid_df = rows.filter("label IS NOT NULL AND size(embedding) > 0").selectExpr(
        "vec_id", "xxhash64(label, size(embedding)) AS node", "embedding"
    )
    return valid_df.mapInArrow(
        _normalise, "vec_id long, node long, unit binary"
    ).selectExpr(
        "vec_id",
        "unit",
        "array(node) AS path",
        "node",
        "unhex(repeat('00', length(unit))) AS centre",
        "1D AS gap",
    )


def _normalise(batches: Batches) -> Batches:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            values = (
                rows["embedding"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, dim)
            )
            # Scale by the largest absolute value first to avoid overflow or underflow in the norm.
            max_abs = np.abs(values).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            scaled = values[is_valid] / max_abs[is_valid, None]
            unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
            unit_vectors = pa.array(
                [vector.tobytes() for vector in unit_vectors], pa.binary()
            )
            yield rows.filter(is_valid).drop_columns("embedding").append_column(
                "unit", unit_vectors
            )


def _traverse(tree: VectorTree, max_distance: float) -> DataFrame:
    """Return node pairs ``a``, ``b`` whose vectors all match, plus unresolved leaf pairs."""
    node = struct("node", "centre", "radius", "size", "lowest", "is_leaf", "rack")
    distance = arrow_udf(_centre_distances, "double")("a.centre", "b.centre")
    radius_sum = col("a.radius") + col("b.radius") + DISTANCE_TOLERANCE
    pairs = tree.levels[0].select(node.alias("a"), node.alias("b"))
    terminal_pairs = []
    for children in [*tree.levels[1:], None]:
        candidates = pairs.withColumn("gap", distance).filter(
            col("gap") - radius_sum <= max_distance
        )
        candidates = stored(
            candidates.select(
                "a", "b", (col("gap") + radius_sum <= max_distance).alias("is_close")
            )
        )
        is_terminal = expr("is_close OR (a.is_leaf AND b.is_leaf)")
        terminal_pairs.append(candidates.filter(is_terminal))
        if children is not None:
            by_parent = children.select("parent", node.alias("child"))
            pairs = _expand_child_pairs(candidates.filter(~is_terminal), by_parent)
    return functools.reduce(DataFrame.union, terminal_pairs)


def _centre_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    centres = zip(
        map(np.frombuffer, as_bytes(first)), map(np.frombuffer, as_bytes(second))
    )
    return pa.array([np.linalg.norm(a - b) for a, b in centres], pa.float64())


def _expand_child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    """Expand node pairs into distinct unordered child pairs. Leaves pass through unchanged."""
    pairs = pairs.withColumn("is_one_node", expr("a.node = b.node"))
    for side in "ab":
        pairs = pairs.join(children, col(f"{side}.node") == col("parent"), "left")
        pairs = pairs.withColumn(side, coalesce("child", side)).drop("parent", "child")
    return pairs.filter("NOT is_one_node OR a.node <= b.node").select("a", "b")


def _link_fully_matched_nodes(tree: VectorTree, pairs: DataFrame) -> DataFrame:
    """Return link counts and edges for node pairs in which every pair of vectors matches."""
    directed_pairs = pairs.selectExpr(
        "inline(IF(a.node = b.node, array(struct(a AS own, b AS other)),"
        " array(struct(a AS own, b AS other), struct(b AS own, a AS other))))"
    )
    counts = directed_pairs.groupBy("own.node", col("own.lowest").alias("root")).agg(
        expr("sum(other.size - int(own.node = other.node)) AS n_links")
    )
    members = tree.points.select("vec_id", explode("path").alias("node")).join(
        counts, "node"
    )
    root_edges = pairs.selectExpr(
        "greatest(a.lowest, b.lowest) AS vec_id",
        "0L AS n_links",
        "least(a.lowest, b.lowest) AS root",
    )
    return members.drop("node").unionByName(root_edges)


def _compare_leaves(tree: VectorTree, pairs: DataFrame, threshold: float) -> DataFrame:
    """Return ``n_links`` and the minimum ``root`` per ``vec_id`` for each pair of leaf groups."""
    schema = "node long, ids binary, points binary, centres binary"
    leaves = tree.points.select("node", "vec_id", "unit").groupBy("node")
    leaves = stored(
        leaves.applyInArrow(lambda rows: _build_leaf(threshold, rows), schema)
    )
    assignments = (
        pairs.selectExpr(
            "xxhash64(least(a.rack, b.rack), greatest(a.rack, b.rack)) AS meeting",
            "stack(2, a.node, b.node, b.node, NULL) AS (node, partner)",
        )
        .groupBy("meeting", "node")
        .agg(collect_list("partner").alias("partners"))
    )
    grouped = spread(assignments.join(leaves, "node"), "meeting").groupBy("meeting")
    schema = "vec_id long, n_links long, root long"
    return grouped.applyInArrow(
        lambda group: _compare_leaf_group(threshold, group), schema
    )


def _build_leaf(threshold: float, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    tree = build_cover_tree(as_matrix(rows["unit"]), threshold)
    arrays = {"ids": rows["vec_id"].to_numpy(), **tree._asdict()}
    return pa.table(
        {"node": rows["node"][:1]} | {k: [arr.tobytes()] for k, arr in arrays.items()}
    )


def _load_leaf(leaf: dict) -> tuple[np.ndarray, CoverTree]:
    ids = np.frombuffer(leaf["ids"], np.int64)
    points = np.frombuffer(leaf["points"]).reshape(len(ids), -1)
    centres = np.frombuffer(leaf["centres"], np.int32).reshape(-1, len(ids))
    return ids, CoverTree(points, centres)


def _compare_leaf_group(threshold: float, group: pa.Table) -> pa.Table:
    """Compare each leaf with its ``partners``, indexing vectors across the concatenated leaves."""
    leaves = group.to_pylist()
    index_by_node = {leaf["node"]: i for i, leaf in enumerate(leaves)}
    leaf_ids, trees = zip(*map(_load_leaf, leaves))
    ids = np.concatenate(leaf_ids)
    bounds = sizes_to_bounds(list(map(len, leaf_ids)))
    n_links, edges = np.zeros(len(ids), np.int64), []
    for left, leaf in enumerate(leaves):
        for right in map(index_by_node.get, leaf["partners"]):
            is_close = close_pairs(trees[left], trees[right], threshold)
            a, b = np.nonzero(np.triu(is_close, 1) if left == right else is_close)
            a, b = a + bounds[left], b + bounds[right]
            degrees = np.bincount(np.concatenate([a, b]), minlength=len(ids))
            n_links += degrees
            indices = np.flatnonzero(degrees)
            rank = sizes_to_bounds(degrees > 0)
            edges.append(
                (indices, local_connected_components(indices, rank[a], rank[b]))
            )
    root = local_connected_components(ids, *np.concatenate(edges, axis=1))
    return pa.table({"vec_id": ids, "n_links": n_links, "root": root}).filter(
        n_links > 0
    )
