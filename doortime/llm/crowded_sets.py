"""Exact similarity join for large groups of near-duplicate shingle sets, such as templated forms.

Candidate filters cannot prune these pairs, and one row per pair would exceed the corpus size. Sets
are instead intersected per tile by matrix multiplication, and each tile emits only a spanning forest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.llm.grouping import connected_components, union_find, with_roots
from doortime.llm.tiles import assign_parts, replicate_to_tiles
from doortime.sources.workspace import materialize, release, replace_materialized

#: Target shingle count and approximate maximum set count per partition of a candidate group.
PART_SHINGLES = 250_000
SETS_PER_PART = 1000

_SHINGLE_BATCH_SIZE = 1024


def find_similarity_edges(
    candidates_df: DataFrame, sets_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return (``node``, ``other``) edges connecting all similar sets that share an ``anchor``.

    ``candidates_df`` has a ``node``, its ``size``, an ``anchor`` node and the ``root`` of its known
    component. Nodes that share an anchor, directly or transitively, form one candidate group.
    """
    candidates_df = candidates_df.select(
        "node", "size", "anchor", F.col("root").alias("clique")
    )
    candidates_df = materialize(candidates_df.distinct(), "crowd-members")
    if candidates_df.isEmpty():
        return candidates_df.selectExpr("node", "anchor AS other")
    components_df = connected_components(candidates_df.select("node", "anchor"))
    members_df = with_roots(candidates_df.drop("anchor").distinct(), components_df)
    set_cost = F.greatest("size", F.lit(PART_SHINGLES // SETS_PER_PART))
    assigned_df = assign_parts(
        members_df,
        crowd="root",
        clique="clique",
        member="node",
        work=set_cost,
        part_work=PART_SHINGLES,
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _tile_spanning_forest(tile, min_percent)

    tiles = replicate_to_tiles(assigned_df.join(sets_df, "node")).groupBy(
        "root", "low", "high"
    )
    edges_df = replace_materialized(
        candidates_df,
        tiles.applyInArrow(find_tile_edges, "node long, other long"),
        "links",
    )
    release(components_df)
    return edges_df


def _tile_spanning_forest(tile: pa.Table, min_percent: int) -> pa.Table:
    part_ids, nodes, clique_ids, sizes = map(
        np.asarray, tile.select(["part", "node", "clique", "size"])
    )
    rows, columns = (
        np.flatnonzero(part_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlaps = _intersection_sizes(tile["shingles"].combine_chunks(), rows, columns)
    is_similar = (100 + min_percent) * overlaps >= min_percent * (
        sizes[rows, None] + sizes[columns]
    )
    row_idx, col_idx = np.nonzero(
        is_similar & (clique_ids[rows, None] != clique_ids[columns])
    )
    linked_nodes, roots = union_find(nodes[rows[row_idx]], nodes[columns[col_idx]])
    return pa.table({"node": linked_nodes, "other": roots})


def _intersection_sizes(
    sets: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count shared shingles between the sets at ``rows`` and ``columns``. Not valid for self-pairs."""
    _, codes, set_counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    set_indices = sets.value_parent_indices().to_numpy()[is_shared[codes]]
    batch_ids, positions = np.divmod(
        (is_shared.cumsum() - 1)[codes[is_shared[codes]]], _SHINGLE_BATCH_SIZE
    )
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sets), _SHINGLE_BATCH_SIZE), np.float32)
        incidence[
            set_indices[batch_ids == batch_id], positions[batch_ids == batch_id]
        ] = 1
        overlaps += (incidence[rows] @ incidence[columns].T).astype(np.int32)
    return overlaps
