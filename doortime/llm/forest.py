"""A forest of random projection spill trees, built level by level over all points.

See Dasgupta and Sinha, "Randomized Partition Trees for Nearest Neighbor Search" (Algorithmica,
2015). Each tree level has a random hyperplane through the origin. Oversized branches are split on
it, and points within a narrow band around the hyperplane spill to both sides.

The data determines only whether a branch is split, not where. This bounds the probability of
separating a similar pair regardless of the surrounding points. Median splits would fall in the gap
between two neighbouring clusters in every tree and miss all pairs across them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.operators.frames import null_safe_join, union_by_name
from doortime.sources.workspace import materialize, release

# Spill band width, relative to the typical projected distance of a pair at the similarity threshold.
_BAND_WIDTH = 0.56
# With that band, a hyperplane separates such a pair with probability below this * tan(angle / 2).
_SEPARATION_RATE = 0.29
# A split must reduce the candidate pairs to at most this fraction, or the hyperplane is skipped.
_MAX_REMAINING_PAIR_RATIO = 0.8
_TRIAL_PLANES = 16
_LEVELS_PER_PASS = 3
_EXTRA_PASSES = 2

_BRANCH_SCHEMA = "point long, weight double, branch long, sides array<byte>"


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into rows of a float64 matrix."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def grow_forest(
    points: DataFrame, *, min_cosine: float, leaf_size: int, recall: float, seed: int
) -> DataFrame:
    """Build the forest and return each ``point`` with every ``leaf`` that its ``vector`` falls in.

    Uses enough trees for a pair at ``min_cosine`` to share a leaf with probability ``recall``, even
    if its branch is split at every level. A leaf's total ``weight`` exceeds ``leaf_size`` only if
    the hyperplanes failed to separate its points.
    """
    band = _BAND_WIDTH * math.sqrt(max(2 - 2 * min_cosine, 1e-4))

    def build_roots(trees: int, levels: int) -> DataFrame:
        project = partial(_project, trees=trees, levels=levels, band=band, seed=seed)
        return points.select("point", "weight", "vector").mapInArrow(
            project, _BRANCH_SCHEMA
        )

    max_root_size, child_fraction = _evaluate_trial_splits(
        build_roots(1, _TRIAL_PLANES)
    )
    depth = math.log(leaf_size / max(max_root_size, leaf_size), child_fraction)
    num_passes = math.ceil(depth / _LEVELS_PER_PASS) + _EXTRA_PASSES if depth else 0
    levels = num_passes * _LEVELS_PER_PASS
    separation_prob = (
        1 - (1 - _SEPARATION_RATE * math.tan(math.acos(min_cosine) / 2)) ** levels
    )
    trees = math.ceil(math.log(1 - recall, separation_prob)) if separation_prob else 1

    active_points = materialize(build_roots(trees, levels), "branches")
    intermediates, finished = [active_points], []
    for _ in range(num_passes):
        splits = materialize(_cuts(active_points, leaf_size, child_fraction), "cuts")
        intermediates.append(splits)
        if splits.isEmpty():
            break
        intermediates.append(
            materialize(_apply_splits(active_points, splits), "branches")
        )
        finished.append(intermediates[-1].filter(F.isnull("sides")))
        active_points = intermediates[-1].filter(F.isnotnull("sides"))

    assignments = union_by_name([*finished, active_points]).select(
        "point", F.col("branch").alias("leaf")
    )
    leaves = materialize(assignments, "leaves")
    release(*intermediates)
    return leaves


def _project(
    batches: Iterator[pa.RecordBatch], trees: int, levels: int, band: float, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per point and tree root, with its side of each hyperplane: -1, 1, or 0 to spill.

    Vectors of different dimensions cannot be compared, so they get different roots.
    """
    for batch in batches:
        dims = batch["vector"].value_lengths()
        for dim in dims.unique().to_pylist():
            dim_batch = batch.filter(pc.equal(dims, dim))
            vectors = normalize_rows(dim_batch["vector"])
            offsets = np.arange(len(dim_batch) + 1) * levels
            for tree in range(trees):
                normals = np.random.default_rng([seed, tree]).standard_normal(
                    (dim, levels)
                )
                sides = np.rint(vectors @ normals / band).clip(-1, 1).astype(np.int8)
                yield pa.record_batch(
                    {
                        "point": dim_batch["point"],
                        "weight": dim_batch["weight"],
                        "branch": np.full(len(dim_batch), dim * trees + tree),
                        "sides": pa.ListArray.from_arrays(offsets, sides.ravel()),
                    }
                )


def _compute_split_stats(active_points: DataFrame, levels: int) -> DataFrame:
    """Compute the ``size`` and each side's weight fraction per ``branch`` and upcoming ``level``."""

    def weight_fraction(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0)) / F.sum("weight")

    next_sides = F.posexplode(F.slice("sides", 1, levels)).alias("level", "side")
    return (
        active_points.select("branch", "weight", next_sides)
        .groupBy("branch", "level")
        .agg(
            F.sum("weight").alias("size"),
            weight_fraction(F.col("side") <= 0).alias("low"),
            weight_fraction(F.col("side") >= 0).alias("high"),
        )
    )


def _remaining_pair_ratio() -> Column:
    return F.col("low") ** 2 + F.col("high") ** 2


def _evaluate_trial_splits(roots: DataFrame) -> tuple[float, float]:
    """Return the largest root size and the mean fraction of a branch on a point's side of a split.

    The fraction is slightly over half, unless the vectors are skewed in one direction and need
    deeper trees.
    """
    child_fraction = _remaining_pair_ratio() / (F.col("low") + F.col("high"))
    mean_fraction = F.round(F.sum(child_fraction * F.col("size")) / F.sum("size"), 2)
    aggregates = F.zeroifnull(F.max("size")), F.least(
        mean_fraction, F.lit(_MAX_REMAINING_PAIR_RATIO)
    )
    return tuple(_compute_split_stats(roots, _TRIAL_PLANES).agg(*aggregates).first())


def _cuts(active_points: DataFrame, leaf_size: int, child_fraction: float) -> DataFrame:
    """Return each oversized ``branch`` with ``cuts``, the upcoming levels at which to split it."""
    is_oversized = F.col("size") * F.pow(child_fraction, "level") > leaf_size
    split_levels = F.collect_set(
        F.when(_remaining_pair_ratio() <= _MAX_REMAINING_PAIR_RATIO, F.col("level"))
    )
    oversized = _compute_split_stats(active_points, _LEVELS_PER_PASS).filter(
        is_oversized
    )
    return oversized.groupBy("branch").agg(split_levels.alias("cuts"))


def _apply_splits(active_points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign points to child branches. Finished branches stay intact and get null ``sides``."""
    rows = null_safe_join(active_points, splits, ["branch"])
    for level in range(_LEVELS_PER_PASS):
        side = F.when(F.array_contains("cuts", level), F.col("sides")[level]).otherwise(
            1
        )
        child_sides = F.when(side == 0, F.lit([-1, 1])).otherwise(F.array(side))
        rows = rows.withColumn("side", F.explode(child_sides))
        rows = rows.withColumn("branch", F.xxhash64("branch", "side"))
    remaining_sides = F.when(
        F.isnotnull("cuts"), F.slice("sides", _LEVELS_PER_PASS + 1, F.size("sides"))
    )
    return rows.select("point", "weight", "branch", remaining_sides.alias("sides"))
