"""Connected components: local to reduce edges within a task, and distributed across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from canopygrid.operators.components import component_roots, local_component_roots
from canopygrid.session import register_pickle_by_value

register_pickle_by_value(__name__)


def local_connected_components(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's component, given edges ``ids[src]`` to ``ids[dst]``."""
    order = ids.argsort()
    rank = order.argsort()
    return ids[order[local_component_roots(len(ids), rank[src], rank[dst])[rank]]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's minimum reachable root, given edges from ``node`` to a lower ``root``."""
    graph_edges = edges.select(lit(0).alias("graph"), "node", "root").distinct()
    return component_roots(graph_edges, "graph").drop("graph")
