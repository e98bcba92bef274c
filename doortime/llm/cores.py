"""Find dense clusters of mutually similar vectors without pairwise comparisons.

Two vectors within half the threshold angle of a centroid are within the threshold angle of each
other. The points around such a centroid form a *core*, which needs only one comparison per point.
Centroids are estimated from the leaves a forest could not split, where dense clusters end up.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.llm.forest import normalize_rows
from doortime.operators.frames import null_safe_join, create_empty_df
from doortime.sources.workspace import materialize, release

# Clusters up to this multiple of the leaf size are cheap enough to compare pairwise.
_OVERSIZED_LEAF_FACTOR = 2
# A small sample of an oversized leaf is enough to include members of its dense cluster.
_HUB_TRIALS = 128
# Prevents floating-point error from admitting pairs just below the similarity threshold.
_MARGIN = 1e-9
# Weights are quantized to this step so that their sums do not depend on row order.
_WEIGHT_STEP = 2**-20


def find_cores(
    points_df: DataFrame, leaves_df: DataFrame, min_cosine: float, leaf_size: int
) -> DataFrame:
    """Return each core ``point`` with its ``core``, in-core ``links`` count and forest ``weight``.

    A point belongs to at most one core, identified by its smallest point ID. A core's total weight
    is just over half of ``leaf_size``, so the forest separates two cores but keeps a single core
    together with its nearby points.
    """
    size_threshold = _OVERSIZED_LEAF_FACTOR * leaf_size
    oversized_df = materialize(
        leaves_df.groupBy("leaf").count().filter(F.col("count") > size_threshold),
        "crowds",
    )
    if oversized_df.isEmpty():
        release(oversized_df)
        return create_empty_df(
            points_df.sparkSession, "point long, core long, links long, weight double"
        )

    def estimate_centroid(partition: pa.Table) -> pa.Table:
        return _estimate_dense_centroid(partition, min_cosine)

    def select_core_members(partition: pa.Table) -> pa.Table:
        cosines = (
            normalize_rows(partition["vector"])
            @ normalize_rows(partition["centre"][:1])[0]
        )
        is_member = cosines >= math.sqrt((1 + min_cosine) / 2) + _MARGIN
        return partition.select(["leaf", "point", "copies"]).filter(is_member)

    assigned_df = materialize(
        _assign_to_largest_leaf(points_df, leaves_df, oversized_df, leaf_size),
        "crowded-points",
    )
    leaf_samples = assigned_df.filter("part = 0").groupBy("leaf")
    centroids_df = leaf_samples.applyInArrow(
        estimate_centroid, "leaf long, centre array<double>"
    )
    centroids_df = materialize(centroids_df, "centres")
    partitions = null_safe_join(assigned_df, centroids_df, ["leaf"], "inner").groupBy(
        "leaf", "part"
    )
    members_df = partitions.applyInArrow(
        select_core_members, "leaf long, point long, copies long"
    )
    members_df = materialize(members_df, "core-members")

    core_stats_df = members_df.groupBy("leaf").agg(
        F.min("point").alias("core"),
        F.count("*").alias("size"),
        F.sum("copies").alias("rows"),
    )
    weight = (F.floor(leaf_size / 2 / _WEIGHT_STEP / F.col("size")) + 1) * _WEIGHT_STEP
    cores_df = null_safe_join(
        members_df,
        core_stats_df.filter(F.col("size") > size_threshold),
        ["leaf"],
        "inner",
    ).select(
        "point",
        "core",
        (F.col("rows") - F.col("copies")).alias("links"),
        weight.alias("weight"),
    )
    cores_df = materialize(cores_df, "cores")
    release(oversized_df, assigned_df, centroids_df, members_df)
    return cores_df


def _assign_to_largest_leaf(
    points_df: DataFrame, leaves_df: DataFrame, oversized_df: DataFrame, leaf_size: int
) -> DataFrame:
    """Assign each point in an oversized leaf to a hash bucket (``part``) of its largest ``leaf``."""
    return (
        null_safe_join(leaves_df, oversized_df, ["leaf"], "inner")
        .groupBy("point")
        .agg(F.max(F.struct("count", "leaf")).alias("crowd"))
        .select("point", "crowd.*")
        .withColumn(
            "part", F.pmod(F.xxhash64("point"), F.ceil(F.col("count") / leaf_size))
        )
        .join(points_df, "point")
    )


def _estimate_dense_centroid(partition: pa.Table, min_cosine: float) -> pa.Table:
    """Return the mean direction of the highest-degree sampled point and its partition neighbours."""
    vectors = normalize_rows(partition.sort_by("point")["vector"])
    sampled_vectors = vectors[:: math.ceil(len(vectors) / _HUB_TRIALS)]
    is_similar = sampled_vectors @ vectors.T >= min_cosine - _MARGIN
    hub_neighbours = vectors[is_similar[is_similar.sum(axis=1).argmax()]]
    return pa.table(
        {"leaf": partition["leaf"][:1], "centre": [hub_neighbours.mean(axis=0)]}
    )
