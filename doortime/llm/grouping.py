"""Connected components by distributed union-find, for graphs of any size.

Tasks run union-find on bounded partitions of the edges and emit only the resulting spanning forests.
Between passes, pointer jumping links each node to its grandparent, halving the length of long paths.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.operators.components import large_star, is_star_forest
from doortime.operators.frames import null_safe_join
from doortime.sources.workspace import materialize, replace_materialized

EDGES_PER_PARTITION = 250_000

_EDGE_SCHEMA = "node long, parent long"


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest id in each node's component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return nodes, nodes[parent]


def connected_components(
    edge_list: DataFrame, share_edges: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``parent``, the smallest id in its component.

    The result is a star forest in which root nodes have no row of their own.
    """
    edges = materialize(
        edge_list.toDF("node", "parent").mapInArrow(
            _spanning_forest_per_batch, _EDGE_SCHEMA
        ),
        "forests",
    )
    while True:
        num_partitions = max(math.ceil(edges.count() / share_edges), 1)
        partitioned = edges.withColumn(
            "share", F.pmod(F.xxhash64("node"), num_partitions)
        )
        edges = replace_materialized(
            edges,
            partitioned.groupBy("share").applyInArrow(_spanning_forest, _EDGE_SCHEMA),
            "forests",
        )
        if num_partitions == 1:
            return edges
        edges = replace_materialized(edges, large_star(edges).distinct(), "forests")
        if is_star_forest(edges):
            return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``root``, the smallest id in the connected component of each row's ``node``."""
    joined = null_safe_join(df, components, ["node"])
    return joined.withColumn("root", F.coalesce("parent", "node")).drop("parent")


def _spanning_forest(edges: pa.Table) -> pa.Table:
    nodes, roots = union_find(edges["node"].to_numpy(), edges["parent"].to_numpy())
    return pa.table({"node": nodes, "parent": roots}).filter(nodes != roots)


def _spanning_forest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per node per batch, so high-degree nodes do not skew their partition."""
    for batch in batches:
        yield from _spanning_forest(pa.table(batch)).to_batches()
