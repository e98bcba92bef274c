"""Near-duplicate embedding detection with a random-projection forest and connected components.

Identical vectors are deduplicated into one *point*. Each leaf is compared by matrix multiplication
in one task, or split into tiles if a dense cluster has made it large. Pairs are never shuffled:
each task returns per-point link counts and a spanning forest. A pair that shares several leaves is
counted only in the first.

A *core* is a large cluster of nearly identical vectors, whose internal pairs are counted without
being compared. The forest is then rebuilt around the cores, so that few other points are compared
with them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.llm.cores import find_cores
from doortime.llm.forest import grow_forest, normalize_rows
from doortime.llm.grouping import connected_components, union_find, with_roots
from doortime.llm.runtime import prepare_workers, short_lived_shuffles
from doortime.llm.tiles import assign_parts, replicate_to_tiles
from doortime.operators.frames import null_safe_join
from doortime.sources.workspace import materialize, release, replace_materialized

# Tile rows compared per chunk, which bounds the number of pairs a task holds in memory.
_CHUNK_ROWS = 128


def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.9,
    leaf_size: int = 8192,
    recall: float = 0.995,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Takes ``vec_id`` and ``embedding`` columns and returns ``vec_id``, ``n_links``, ``component_id``
    and ``kept`` for each input row.

    Linked pairs have a double-precision cosine similarity of at least ``min_cosine``. A pair
    exactly at the threshold is found with a probability of at least ``recall``. Each component is
    identified by its smallest id, which is the one kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links,
    and vectors of different lengths are never linked. A row with a null id is kept, with no links
    and no component. Duplicate rows link to each other. Empty input gives an empty result, and
    other columns are ignored.
    """
    if not (0 < recall < 1 and 0 < min_cosine <= 1):
        raise ValueError("recall and min_cosine must lie between 0 and 1")
    spark = embeddings.sparkSession
    prepare_workers(spark)
    is_valid = (
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda x: F.abs(x) < float("inf"))
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_cosine)

    build_forest = partial(
        grow_forest,
        min_cosine=min_cosine,
        leaf_size=leaf_size,
        recall=recall,
        seed=seed,
    )
    with short_lived_shuffles(spark):
        by_vector = vectors.filter(F.isnotnull("vector")).groupBy("vector")
        points = by_vector.agg(
            F.min("vec_id").alias("point"), F.count("*").alias("copies")
        )
        points = materialize(points, "points")
        leaves = build_forest(points.withColumn("weight", F.lit(1.0)))
        cores = find_cores(points, leaves, min_cosine, leaf_size)
        if not cores.isEmpty():
            release(leaves)
            leaves = build_forest(
                points.join(cores, "point", "left").fillna({"weight": 1.0})
            )
        tiles = _tiles(points, leaves, cores, leaf_size).groupBy("leaf", "low", "high")
        tile_links = tiles.applyInArrow(
            compare_tile, "point long, partner long, links long"
        )
        tile_links = replace_materialized(leaves, tile_links, "vector-links")
        links = tile_links.union(cores.select("point", "core", "links"))
        components = connected_components(links.select("point", "partner"))

    degrees = links.groupBy("point").agg(F.sum("links").alias("links"))
    joined = null_safe_join(vectors, points.join(degrees, "point", "left"), ["vector"])
    return with_roots(
        joined.withColumn("node", F.coalesce("point", "vec_id")), components
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.col("root").alias("component_id"),
        F.equal_null("vec_id", "root").alias("kept"),
    )


def _tiles(
    points: DataFrame, leaves: DataFrame, cores: DataFrame, leaf_size: int
) -> DataFrame:
    """Replicate each point to its tiles in every ``leaf`` it is in, with its ``earlier_leaves``."""
    members = leaves.join(cores.select("point", "core"), "point", "left")
    partitioned = assign_parts(
        members,
        crowd="leaf",
        clique="core",
        member="point",
        work=F.lit(1),
        part_work=leaf_size,
    )
    assignments = F.array_sort(F.collect_set(F.struct("leaf", "part", "meets"))).alias(
        "homes"
    )
    return replicate_to_tiles(
        points.join(partitioned.groupBy("point", "core").agg(assignments), "point")
        .select("*", F.posexplode("homes").alias("number", "home"))
        .select(
            "home.*",
            F.slice("homes.leaf", 1, F.col("number")).alias("earlier_leaves"),
            "point",
            F.coalesce("core", "point").alias("core"),
            "copies",
            "vector",
        )
    )


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Count each ``point``'s ``links`` outside its core, with its local root as ``partner``."""
    vectors = normalize_rows(tile["vector"])
    prior_leaves = tile["earlier_leaves"].combine_chunks()
    part, core, copies = (tile[name].to_numpy() for name in ("part", "core", "copies"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    indices = np.arange(len(tile))
    links = np.zeros(len(tile), np.int64)
    roots = indices
    for rows, columns, similar in _iter_similarity_chunks(
        vectors, part == low, part == high, min_cosine
    ):
        similar &= core[rows, None] != core[columns]
        similar &= ~_pairwise_overlap(
            prior_leaves.take(rows), prior_leaves.take(columns)
        )
        if similar.any():
            links[rows] += similar @ copies[columns]
            links[columns] += copies[rows] @ similar
            row_idx, column_idx = np.nonzero(
                similar & (roots[rows, None] != roots[columns])
            )
            endpoints = np.append(indices, rows[row_idx]), np.append(
                roots, columns[column_idx]
            )
            _, roots = union_find(*endpoints)
    points = tile["point"].to_numpy()
    return pa.table({"point": points, "partner": points[roots], "links": links}).filter(
        links > 0
    )


def _iter_similarity_chunks(
    vectors: np.ndarray, is_row: np.ndarray, is_column: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, column indices and boolean mask of the similar pairs in each chunk."""
    rows = np.flatnonzero(is_row)
    columns = np.flatnonzero(is_column)
    targets = vectors[is_column]
    is_symmetric = np.array_equal(rows, columns)
    for start in range(0, len(rows), _CHUNK_ROWS):
        chunk = rows[start : start + _CHUNK_ROWS]
        offset = start if is_symmetric else 0
        similar = vectors[chunk] @ targets[offset:].T >= min_cosine
        if is_symmetric:
            similar[:, : len(chunk)] &= chunk[:, None] < chunk
        row_mask = similar.any(axis=1)
        col_mask = similar.any(axis=0)
        if row_mask.any():
            yield chunk[row_mask], columns[offset:][col_mask], similar[
                np.ix_(row_mask, col_mask)
            ]


def _pairwise_overlap(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of left and right lists that share a value."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()), pa.int64())

    def incidence_matrix(lists: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(lists), len(common) + 1), np.float32)
        value_idx = pc.index_in(lists.flatten(), common).fill_null(len(common))
        matrix[lists.value_parent_indices().to_numpy(), value_idx.to_numpy()] = 1
        return matrix[:, :-1]

    return incidence_matrix(left) @ incidence_matrix(right).T > 0
