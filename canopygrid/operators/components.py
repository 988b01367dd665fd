"""Connected components, computed in memory for small graphs or on Spark for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from canopygrid.joins import join_dimension
from canopygrid.scratch import materialise
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)


def local_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's component, given undirected edges on zero-based ids."""
    root = np.arange(n_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
    return root


def component_roots(edges: DataFrame, graph_key: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has the ``graph_key`` column, ``node`` and ``root``, with ``root < node``. Each key
    value is a separate graph. Uses the alternating star algorithm (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which takes about log(n) iterations even for one
    long chain.
    """
    edges = materialise(edges)
    while not _is_star_forest(edges, graph_key):
        edges = materialise(_small_star(_large_star(edges, graph_key), graph_key))
    return edges


def _symmetrise_edges(edges: DataFrame, graph_key: str) -> DataFrame:
    return edges.selectExpr(
        graph_key, "stack(2, node, root, root, node) AS (hub, other)"
    )


def _is_star_forest(edges: DataFrame, graph_key: str) -> bool:
    """Return whether every non-root node has exactly one edge."""
    edges_by_node = _symmetrise_edges(edges, graph_key).groupBy(graph_key, "hub")
    node_status = edges_by_node.agg(
        expr("min(other) < hub AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame, graph_key: str) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _symmetrise_edges(edges, graph_key)
    min_nodes = symmetric_edges.groupBy(graph_key, "hub").agg(
        expr("least(hub, min(other)) AS root")
    )
    linked = join_dimension(
        symmetric_edges.filter("other > hub"), min_nodes, [graph_key, "hub"]
    )
    return linked.selectExpr(graph_key, "other AS node", "root").distinct()


def _small_star(edges: DataFrame, graph_key: str) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy(graph_key, "node").agg(F.min("root").alias("least"))
    linked = join_dimension(edges, min_nodes, [graph_key, "node"]).selectExpr(
        graph_key, "IF(root = least, node, root) AS node", "least AS root"
    )
    return linked.distinct()
