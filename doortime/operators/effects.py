"""Least squares for ``value = level[unit] + effect[category]``, with any number of units.

Given the effects, a unit's level is a simple mean. Substituting it leaves a linear system in the
effects alone, whose matrix is the Laplacian of the graph of categories connected by shared units.

The fit is only identified up to a constant in each connected component of units and categories.
Both solvers scale the system by the category row counts and return the minimum-norm solution, which
is exactly the one whose effects average zero over the rows of each component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.operators.frames import null_safe_join
from doortime.sources.workspace import materialize, replace_materialized

# Up to this many categories, the system is aggregated in one pass and solved directly.
DIRECT_SOLVER_LIMIT = 512

_TOLERANCE = 1e-9
_ZERO_EIGENVALUE = 1e-13


def fit_effects(cells: DataFrame, direct_limit: int = DIRECT_SOLVER_LIMIT) -> DataFrame:
    """Estimate the ``effect`` of each ``category``.

    ``cells`` has one row per observed ``unit`` and ``category`` pair, with its row count ``n`` and
    the ``total`` of its values. Null is treated as a regular unit or category.
    """
    categories = cells.groupBy("category").agg(
        F.sum("n").cast("double").alias("weight")
    )
    category_table = categories.orderBy("category").limit(direct_limit + 1).toArrow()
    if 0 < category_table.num_rows <= direct_limit:
        return _solve_directly(cells, category_table)
    return _solve_iteratively(materialize(cells, "cells"))


def compute_unit_levels(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute the row count (``rows``), raw ``mean`` and effect-adjusted ``level`` per ``unit``."""
    return (
        null_safe_join(cells, effects, ["category"])
        .groupBy("unit")
        .agg(
            F.sum("n").alias("rows"),
            (F.sum("total") / F.sum("n")).alias("mean"),
            (F.sum(F.col("total") - F.col("n") * F.col("effect")) / F.sum("n")).alias(
                "level"
            ),
        )
    )


def _solve_directly(cells: DataFrame, categories: pa.Table) -> DataFrame:
    spark = cells.sparkSession
    size = categories.num_rows
    category_index = spark.createDataFrame(
        categories.append_column("index", [np.arange(size)])
    )

    def build_partial_system(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum one partition's edge weights, with the right-hand side as an extra column."""
        system = np.zeros((size, size + 1))
        for batch in batches:
            entries = batch["cells"].flatten()
            idx = (
                batch["cells"].value_parent_indices().to_numpy(),
                entries.field("index").to_numpy(),
            )
            counts, totals = np.zeros((2, batch.num_rows, size))
            counts[idx], totals[idx] = entries.field("n"), entries.field("total")
            proportions = counts / counts.sum(axis=1, keepdims=True)
            system[:, :size] += proportions.T @ counts
            system[:, size] += totals.sum(axis=0) - proportions.T @ totals.sum(axis=1)
        nonzero = np.flatnonzero(system)
        yield pa.record_batch({"position": nonzero, "value": system.ravel()[nonzero]})

    sparse_system = (
        null_safe_join(cells, F.broadcast(category_index), ["category"])
        .groupBy("unit")
        .agg(F.collect_list(F.struct("index", "n", "total")).alias("cells"))
        .select("cells")
        .mapInArrow(build_partial_system, "position bigint, value double")
        .groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((size, size + 1))
    system.flat[sparse_system["position"].to_numpy()] = sparse_system[
        "value"
    ].to_numpy()
    adjacency, rhs = system[:, :size], system[:, size]

    scale = categories["weight"].to_numpy() ** -0.5
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    eigenvalues, eigenvectors = np.linalg.eigh(laplacian * np.outer(scale, scale))
    is_positive = eigenvalues > _ZERO_EIGENVALUE
    basis = eigenvectors[:, is_positive]
    effects = scale * (basis @ (basis.T @ (scale * rhs) / eigenvalues[is_positive]))
    return spark.createDataFrame(
        pa.table({"category": categories["category"], "effect": effects})
    )


def _solve_iteratively(cells: DataFrame) -> DataFrame:
    """Solve by preconditioned conjugate gradients, storing all vectors as DataFrame columns."""
    weight = F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("excess")
    state = checkpoint = materialize(
        _sum_residuals_by_category(cells).select(
            "category",
            weight,
            F.lit(0.0).alias("effect"),
            product.alias("residual"),
            (product / weight).alias("direction"),
        ),
        "effects",
    )
    error, size = state.agg(
        F.zeroifnull(F.sum(residual * residual / weight)), F.count("*")
    ).first()
    sum_of_squares = cells.agg(
        F.zeroifnull(F.sum(F.col("total") ** 2 / F.col("n")))
    ).first()[0]

    # In exact arithmetic the method converges in at most one iteration per category.
    for _ in range(2 * size + 1):
        if error <= sum_of_squares * _TOLERANCE**2:
            return state.select("category", "effect")
        direction_cells = null_safe_join(cells, state, ["category"]).withColumn(
            "total", F.col("n") * direction
        )
        products = _sum_residuals_by_category(direction_cells).drop("weight")
        state = checkpoint = replace_materialized(
            checkpoint, null_safe_join(state, products, ["category"]), "effects"
        )
        step = error / state.agg(F.sum(direction * product)).first()[0]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * product,
            }
        ).drop("excess")
        prev_error = error
        error = state.agg(F.sum(residual * residual / weight)).first()[0]
        state = state.withColumn(
            "direction", residual / weight + error / prev_error * direction
        )
    raise ArithmeticError(f"The effects of {size} categories did not converge")


def _sum_residuals_by_category(cells: DataFrame) -> DataFrame:
    """Per category, count rows (``weight``) and sum residuals from the unit means (``excess``)."""
    unit_means = cells.groupBy("unit").agg(
        (F.sum("total") / F.sum("n")).alias("unit_mean")
    )
    return (
        null_safe_join(cells, unit_means, ["unit"])
        .groupBy("category")
        .agg(
            F.sum("n").alias("weight"),
            F.sum(F.col("total") - F.col("n") * F.col("unit_mean")).alias("excess"),
        )
    )
